"""Periodic runs, relative parsing and Merkle manifests against brute force on small made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import merkle, periodic_runs, relative_parsing, text as tx

DOCS = "doc_id long, text string, kept string, runs int, path string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            run = words[i : j + period]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(6, 4 * period) and not smaller:
                found.append((i, len(run), period))
            i = max(i + 1, j)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    draw = random.Random(1)
    for _ in range(1500):
        letters = draw.choice([1, 2, 2, 3, 5])
        words = [draw.randrange(letters) for _ in range(draw.randint(0, 50))]
        for _ in range(draw.randint(0, 3)):
            part = [draw.randrange(letters) for _ in range(draw.randint(1, 12))]
            at = draw.randint(0, len(words))
            words[at:at] = (part * 7)[: draw.randint(0, 7 * len(part))]
        assert periodic_runs.find_runs(tx.mix(np.array(words, np.uint64) + np.uint64(9))) == brute_runs(words)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: repetitions, shared passages, passages that begin or end in others, and odd rows."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdefghé") for _ in range(draw.randint(1, 6)))
    passages = [[word() for _ in range(n)] for n in (19, 20, 21, 33, 80, 200)]
    found = [None, "", " \n\t", "one", "same " * 500, "a b\x0bc " * 90, "a b c " * 90, "Word" * 9000]
    for _ in range(60):
        parts = []
        for _ in range(draw.randint(1, 5)):
            passage = draw.choice(passages)
            cut = draw.randint(0, len(passage) // 3)
            parts += [word() for _ in range(draw.randint(0, 9))] + passage[cut : len(passage) - draw.randint(0, cut)]
        found.append(draw.choice([" ", "\n", "  "]).join(parts))
    common = " ".join(passages[0])
    return found + [f"{common} {i} {common} {i % 3}" for i in range(40)] + [found[-1]] * 3


def test_collapsed_texts(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)] + [(None, "b " * 7, "", 0, "")], DOCS)
    rows = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    lines = {r.doc_id: r for r in periodic_runs.run_summary(periodic_runs.collapse_runs(docs)).collect()}
    assert rows[None].collapsed == "b" and len(rows) == len(texts) + 1
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = brute_runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        left = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert (rows[i].n_words, [tuple(r) for r in rows[i].runs], rows[i].collapsed) == (len(words), runs, left)
        longest = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None, None, None))
        ratio = longest[1] and 1000 * longest[1] // longest[2]
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{a},{b},{c}\n" for a, b, c in runs), left)]
        assert tuple(lines[i]) == (i, len(runs), *longest, ratio, *digests)


@pytest.mark.parametrize("crowded", [relative_parsing.CROWDED, 2])
def test_relative_parsing_equals_brute_force(spark, texts, monkeypatch, crowded):
    monkeypatch.setattr(relative_parsing, "CROWDED", crowded)
    docs = spark.createDataFrame([(3 * i, t, "x", 1, "y") for i, t in enumerate(texts)] + [(None, texts[-1], "", 0, "")], DOCS)
    rows = {r.doc_id: r for r in relative_parsing.parse_documents(docs.repartition(5)).collect()}
    words = {3 * i: WORD.findall(t or "") for i, t in enumerate(texts)}
    assert rows[None].n_removed == 0 and len(rows) == len(texts) + 1
    seen = set()
    for i, own in words.items():
        gone = [False] * len(own)
        for p in range(len(own) - 19):
            key = tuple(own[p : p + 20])
            if key in seen:
                gone[p : p + 20] = [True] * 20
            seen.add(key)
        assert (rows[i].n_words, rows[i].n_removed, rows[i].kept) == (len(own), sum(gone), " ".join(w for w, g in zip(own, gone) if not g))
        for start, length, source, at in rows[i].factors:
            assert (source, at) < (i, start) and own[start : start + length] == words[source][at : at + length]


def test_repeated_rows_do_not_remove_each_other(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(7, text), (7, text), (9, text)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in relative_parsing.parse_documents(docs).collect()) == [(7, 0), (7, 0), (9, 50)]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root of a list of digests, and each one's siblings on the way up."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(own):
            group = place // 3 * 3
            paths[i] += nodes[group:place] + nodes[place + 1 : group + 3]
            own[i] = place // 3
        nodes = [digest(*nodes[g : g + 3]) for g in range(0, len(nodes), 3)]
    return nodes[0], paths


def test_manifest_equals_brute_force(spark):
    draw = random.Random(3)
    sources = [None, "", "a", "é", "b"] + ["hot"] * 6
    rows = [(i * 7 % 1999, draw.choice(sources), "x\n" * (i % 4) if i % 9 else None) for i in range(400)] + [(5000, "lone", "t")]
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = {r[0]: digest(*map(value, r)) for r in rows}
    subroots, paths = [], {}
    groups = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    for source in groups:
        ids = sorted(r[0] for r in rows if r[1] == source)
        root, found = tree([leaf[i] for i in ids])
        subroots.append(root)
        paths |= {i: (root, p, len(subroots) - 1) for i, p in zip(ids, found)}
    root, tops = tree(subroots)

    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("root", F.lit("a column with a clashing name"))
    changed = F.replace("text", F.lit("\n"), F.lit(""))
    docs = docs.withColumn("leaf", merkle.row_digest("doc_id", "source", "text")).withColumn("now", merkle.row_digest("doc_id", "source", changed))
    found = merkle.verify(merkle.prove(docs, "leaf", "source", "doc_id"), "doc_id", "leaf", "now").collect()
    assert {tuple(r)[:5] for r in found} == {(i, leaf[i], top, root, digest(*p, *tops[g])) for i, (top, p, g) in paths.items()}
    intact = {r[0] for r in rows if "\n" not in (r[2] or "")}
    assert len(found) == len(rows) and {r.doc_id for r in found if r.verified} == intact
    assert all(r.verified == (r.folded_root == root) for r in found)


def test_equal_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "t")] * 4 + [(None, None, None)], "doc_id long, source string, text string")
    docs = docs.withColumn("leaf", merkle.row_digest(*docs.columns))
    found = merkle.verify(merkle.prove(docs, "leaf", "source", "doc_id"), "doc_id", "leaf", "leaf").collect()
    assert len(found) == 5 and all(r.verified for r in found)
    assert merkle.prove(docs.limit(0), "leaf", "source", "doc_id").count() == 0
    none = spark.createDataFrame([], DOCS)
    assert periodic_runs.collapse_runs(none).count() == relative_parsing.parse_documents(none).count() == 0
