"""Near duplicates, repeated passages and embedding links against brute force on small made-up rows."""

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from carelake.llm import embedding_dedup, near_dedup, repeated_passages
from carelake.llm.tables import components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, kept string, n int"


def grouped(ids, links):
    """Smallest id reachable from each id."""
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.fixture(scope="module")
def texts():
    """Made-up prose: copies with one to twelve changed words, odd texts, and columns with clashing names."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefghijklmnoé") for _ in range(draw.randint(2, 8)))
    bases = [[word() for _ in range(120)] for _ in range(4)]
    found = []
    for base in bases:
        for changes in (0, 0, 1, 2, 3, 4, 8, 12):
            copy = list(base)
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = word()
            found.append(" ".join(copy).capitalize())
    found += [None, "", " \n\t", "one", "One", "two words", "a b c d e", "A b c\x0bd e", "same " * 300, "same " * 299, "word" * 5000]
    return found + [found[0][:300] + " | " + found[9][40:200], "é" * 60, "xé" * 40 + "é" * 60]


def test_near_duplicates_equal_brute_force(spark, texts):
    rows = [(i * 3, t, "x", 1) for i, t in enumerate(texts)]
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and sets[b]]
    root = grouped(sets, links)
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {tuple(r) for r in found} == {(i, len(s), root[i], root[i] == i) for i, s in sets.items()}
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "kept", "n"] and {r.doc_id for r in kept.collect()} == set(root.values())


def test_corpus_keeps_one_of_copies_from_four_fifths_on(spark):
    # Made-up texts of 110 words; each changed word changes 5 of the 106 shingles.
    changed = lambda name, places: " ".join(f"{name}{'x' * (i in places)}{i}" for i in range(110))
    texts = [changed("a", ()), changed("a", (30, 70)), changed("b", ()), changed("b", (20, 50, 80))]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)
    # 96 of 116 shingles shared, 0.83, is a copy; 91 of 121, 0.75, is not.
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()} == {0, 2, 3}


def test_repeated_passages_equal_brute_force(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    seen, expected = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone, own = [False] * len(data), set()
        for p in range(len(data) - 49):
            own.add(data[p : p + 50])
            if data[p : p + 50] in seen:
                gone[p : p + 50] = [True] * 50
        seen |= own
        left = bytes(b for b, g in zip(data, gone) if not g)
        expected[i] = (i, len(data), sum(gone), sum(1 for g, _ in itertools.groupby(gone) if g), hashlib.sha256(left).hexdigest(), left.decode(errors="ignore"))
    docs = spark.createDataFrame(rows, DOCS)
    found = repeated_passages.repeated_passages(docs).collect()
    assert {tuple(r) for r in found} == {e[:5] for e in expected.values()}
    cut = repeated_passages.without_repeats(docs)
    assert cut.schema == docs.schema
    assert {r.doc_id: r.text for r in cut.collect()} == {i: None if texts[i] is None else e[5] for i, e in expected.items()}


def test_embedding_links_equal_brute_force(spark):
    random_ = np.random.default_rng(2)
    rows = []
    for i in range(240):
        base = random_.standard_normal(16) if i % 6 == 0 else base
        rows.append((i, (base + random_.standard_normal(16) * 0.12 * (i % 6)).tolist(), i % 12 // 6, "x"))
    rows += [(300 + k, rows[0][1], 0, "x") for k in range(3)]
    rows += [(400, None, 0, "x"), (401, [0.0] * 16, 0, "x"), (402, [math.nan] * 16, 0, "x"), (403, [None] + [1.0] * 15, 0, "x"), (404, rows[0][1], None, "x"), (405, [], 0, "x")]
    good = [r for r in rows if r[0] < 400]
    unit = {r[0]: np.array(r[1]) / np.linalg.norm(r[1]) for r in good}
    links = [(a[0], b[0]) for a, b in itertools.combinations(good, 2) if a[2] == b[2] and unit[a[0]] @ unit[b[0]] >= 0.93]
    root = grouped([r[0] for r in rows], links)
    count = {r[0]: sum(r[0] in link for link in links) for r in rows}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n_links string")
    for block in (2048, 16):
        found = embedding_dedup.link_embeddings(frame, 0.93, block=block).collect()
        assert len(links) > 50 and {tuple(r) for r in found} == {(i, count[i], root[i], root[i] == i) for i in root}


def test_upper_bounds_hold():
    random_ = np.random.default_rng(3)
    unit = random_.standard_normal((200, 24))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    turned, codes, factors = embedding_dedup.encode(unit, embedding_dedup.rotation(24))
    assert (embedding_dedup.upper_bounds(codes, factors, turned) >= unit @ unit.T).all()


def test_components_of_a_path_a_star_and_nothing(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 120)] + [(7, 7), (None, 3), (500, 500)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(21)} | {(k, 100) for k in range(100, 120)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert near_dedup.near_duplicates(docs).count() == repeated_passages.repeated_passages(docs).count() == 0
    assert embedding_dedup.link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0
