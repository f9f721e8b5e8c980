"""URL filters: longest-prefix rules, and an exact block list held in a cascade of Bloom filters.

A single Bloom filter lets some unlisted keys through. Since all keys of the corpus are known, a second
filter can hold exactly those false positives, a third the listed keys that the second catches by
mistake, and so on until none is left. The cascade then answers exactly for every key of the corpus,
takes a few bits per listed key and needs no join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from carelake.llm.tables import stored

MAX_FILTER_BYTES = 256 << 20

#: Parts of host names that mark advertising, adult, betting and spam sites.
BLOCKED_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")


def url_host(url: Column) -> Column:
    """The host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The path: what follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """``(rule, verdict)`` of the longest fitting rule, or null.

    A rule such as ``("example.org/en/", "block")`` fits its host and all subdomains when the path starts
    with the rule's path.
    """
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


@dataclass(frozen=True)
class Cascade:
    """Filter levels as (number of bits, number of hashes, 64-bit words of bits)."""

    levels: tuple[tuple[int, int, np.ndarray], ...]

    def contains(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether keys with these two hashes are listed; exact for keys of the universe."""
        listed = np.zeros(len(first), bool)
        asked = np.arange(len(first))
        for depth, level in enumerate(self.levels):
            hit = _hits(level, first[asked], second[asked])
            asked = asked[hit]
            # Passing an odd number of filters speaks for the list, an even number against it.
            listed[asked] = depth % 2 == 0
        return listed


def _hits(level: tuple[int, int, np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    bits, hashes, words = level
    hit = np.ones(len(first), bool)
    for i in range(hashes):
        place = (first % bits + i * (second % bits)) % bits
        hit &= (words[place >> 6] >> (place & 63)) & 1 == 1
    return hit


def key_hashes(key: Column | str) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a key."""
    return F.xxhash64(key), F.xxhash64(key, F.lit(1))


def _level(keys: DataFrame, count: int, rate: float, depth: int, max_bytes: int) -> tuple[int, int, np.ndarray]:
    hashes = max(1, round(np.log2(1 / rate)))
    # Every level has another odd size, so keys that share their places in one part in the next.
    bits = max(64, int(np.ceil(count * hashes / np.log(2)))) // 2 * 2 + 2 * depth + 1
    if bits // 8 > max_bytes:
        raise ValueError(f"the filter for {count} keys takes {bits // 8} bytes, above {max_bytes}: split the list by a hash of the key, and filter once for each part")
    place = F.explode(F.transform(F.sequence(F.lit(0), F.lit(hashes - 1)), lambda i: F.pmod(F.pmod("first", F.lit(bits)) + i * F.pmod("second", F.lit(bits)), F.lit(bits))))
    bit = keys.select(place.alias("place"))
    rows = bit.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow().to_pandas()
    words = np.zeros(bits // 64 + 1, np.int64)
    words[rows["word"]] = rows["bits"]
    return bits, hashes, words


def build_cascade(keys: DataFrame, key: str = "key", listed: str = "listed", max_bytes: int = MAX_FILTER_BYTES) -> Cascade:
    """A cascade that answers exactly for every key in ``keys``, the complete universe.

    ``listed`` marks the keys to find; a key marked on any of its rows is listed. Null keys are left out.
    Every level is built by Spark and only its bits come to the driver; a list whose bits would exceed
    ``max_bytes`` raises. An empty list gives an empty cascade, which contains nothing.
    """
    one = keys.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.coalesce(listed, F.lit(False))).alias("listed"))
    first, second = key_hashes(key)
    one = stored(one.select(first.alias("first"), second.alias("second"), "listed"), "filter-keys")
    sizes = {row.listed: row["count"] for row in one.groupBy("listed").count().collect()}
    levels: list[tuple[int, int, np.ndarray]] = []
    inside, count = True, sizes.get(True, 0)
    others = sizes.get(False, 0)
    while count:
        if len(levels) > 60:
            raise ValueError("two different keys share both hashes")
        # The first filter lets through about as many unlisted keys as there are listed ones.
        rate = min(0.5, max(1e-6, count / max(others, 1) * 0.7)) if not levels else 0.5
        levels.append(_level(one.where(F.col("listed") == inside), count, rate, len(levels), max_bytes))
        test = _tester(one, levels[-1])
        # Only keys that passed every filter so far can still be told apart wrongly.
        one = stored(one.where((F.col("listed") == inside) | test("first", "second")), "filter-keys")
        inside = not inside
        count = one.where(F.col("listed") == inside).count()
    return Cascade(tuple(levels))


def _tester(df: DataFrame, level: tuple[int, int, np.ndarray]):
    shared = df.sparkSession.sparkContext.broadcast(level)

    @F.pandas_udf("boolean")
    def test(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(_hits(shared.value, first.to_numpy(), second.to_numpy()))

    return test


def in_cascade(df: DataFrame, cascade: Cascade, key: Column) -> Column:
    """Whether a key of the universe is listed; false for a null key."""
    shared = df.sparkSession.sparkContext.broadcast(cascade)

    @F.pandas_udf("boolean")
    def test(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(shared.value.contains(first.to_numpy(), second.to_numpy()))

    return key.isNotNull() & test(*key_hashes(key))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], listed_words: tuple[str, ...] = BLOCKED_HOST_WORDS, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Per page: its id, ``host``, ``path``, the longest fitting ``rule`` and the ``verdict``.

    The verdict is the rule's. Where no rule fits, a page is blocked if its host is on the block list:
    the hosts of the corpus with one of ``listed_words`` between dots and hyphens. A null url, or one
    without ``://``, has an empty host and path and is allowed. Repeated rows are judged one by one.
    """
    parts = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    words = F.array(*[F.lit(w) for w in listed_words]).cast("array<string>")
    listed = F.arrays_overlap(F.split("host", "[.-]"), words)
    cascade = build_cascade(parts.select("host").distinct().select(F.col("host").alias("key"), listed.alias("listed")))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    judged = parts.select("*", rule.alias("found"), in_cascade(parts, cascade, F.col("host")).alias("listed"))
    verdict = F.coalesce("found.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))
