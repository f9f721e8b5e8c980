"""Mixing, quality rules, class model, token counts, languages, pieces and URL filters on small made-up rows."""

import itertools
import math
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carelake.llm import class_model, language_id, quality, sentence_pieces, source_mixing, token_counts, url_filter

ODD = [None, "", " ", "\n\n", "a", "a a a a", "x" * 30_000, "Ünïcode ﬁ 漢字 <|endoftext|> it's 12.5%", " two  spaces \t tab\r\nline "]
DOCS = "doc_id long, text string, score string, source string"


def docs_of(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, "x", source) for i, t in enumerate(texts)], DOCS)


def test_mixing_meets_the_weights(spark):
    rows = [(i, "word " * (1 + i % 7), "x", ("a", "a", "a", "b", None)[i % 5]) for i in range(20_000)]
    docs = spark.createDataFrame(rows, DOCS)
    weights = spark.createDataFrame([("a", 1.0), ("b", 2.0), (None, 1.0), ("gone", 5.0)], "source string, weight double")
    mixed = source_mixing.mix_sources(docs, weights)
    assert mixed.schema == docs.schema
    sizes = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.length("text")).alias("n")).collect()}
    total = sum(sizes.values())
    for source, share in (("a", 0.25), ("b", 0.5), (None, 0.25)):
        assert math.isclose(sizes[source] / total, share, rel_tol=0.06)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, source_mixing.mix_sources(docs.repartition(5), weights).collect()))
    assert source_mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_a_tiny_source_meets_its_weight(spark):
    docs = spark.createDataFrame([(0, "x", "x", "tiny")] + [(i, "word " * 100, "x", "large") for i in range(1, 61)], DOCS)
    weights = spark.createDataFrame([("tiny", 1.0), ("large", 1.0)], "source string, weight double")
    rate = {r.source: r.rate for r in source_mixing.repetition_rates(docs, weights).collect()}["tiny"]
    copies = source_mixing.mix_sources(docs, weights).where("source = 'tiny'").count()
    assert rate > 15_000 and math.isclose(copies, rate, rel_tol=0.04)


def test_poisson_table_is_the_distribution(spark):
    for rate in (0.3, 4.0, 900.0):
        table = spark.range(1).select(source_mixing.poisson_table(F.lit(rate)).alias("t")).first().t
        below = [math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in range(len(table))]
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(table, itertools.accumulate(below)))


def test_quality_statistics_and_verdicts(spark):
    # Made-up good prose and made-up junk, with labels for some of the good.
    draw = random.Random(1)
    good = [" ".join(draw.choice(["the", "old", "house", "stood", "near", "a", "quiet", "river", "and", "we", "saw"]) + str(draw.randrange(9)) for _ in range(80)) for _ in range(60)]
    junk = [" ".join(f"{draw.choice(['buy', 'win', 'now'])}{draw.randrange(99)}$$$ |" for _ in range(60)) for _ in range(20)]
    texts = [*good, *junk, "one two three\n\none two three\n one two three", *ODD]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(i, 1) for i in range(0, 60, 2)] + [(60, 0), (None, 1), (0, 1)], "doc_id long, quality int")
    ratio = quality.fit_ratio(docs, quality.trusted_ids(labels))
    found = {r.doc_id: r for r in quality.judge_quality(docs, ratio).collect()}
    assert all(found[i].kept for i in range(60)) and not any(found[i].kept for i in range(60, len(texts)))
    assert found[60].n_symbols == 240 and not found[60].base_failed
    # Nine words, each inside a repeated run of three; one line repeats another exactly.
    assert tuple(found[80])[1:7] == (9, 33, 0, 1, 9, True)
    assert tuple(found[81])[1:7] == (0, 0, 0, 0, 0, True) and found[86].n_repeat_words == 4
    assert quality.keep_quality(docs, ratio).collect() == docs.where("doc_id < 60").collect()
    assert quality.fit_ratio(docs.limit(0), quality.trusted_ids(labels)).any() == False


def test_class_model_counts_and_beats_single_words(spark):
    # Two made-up languages; a word says which one the next comes from.
    draw = random.Random(2)
    texts = [" ".join(f"{k}{draw.randrange(40)}" for _ in range(60)) for k in "ab" * 150]
    texts += ODD
    found = {r.doc_id: r for r in class_model.score_held_out(docs_of(spark, texts)).collect()}
    words = [[w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "").replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" ") if w] for t in texts]
    trained = [w for i, w in enumerate(words) if not found[i].held_out]
    counts = Counter(itertools.chain(*trained))
    total, types = sum(counts.values()) + len(trained), len(counts) + 1
    for i, own in enumerate(words):
        base = sum(math.log10((c + 1) / (total + types + 1)) for c in [*(counts[w] for w in own), len(trained)])
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own) + 1, sum(counts[w] > 0 for w in own) + 1, total)
        assert math.isclose(found[i].base_score, base, rel_tol=1e-9)
    out = [r for r in found.values() if r.held_out and r.doc_id < 300]
    assert out and sum(r.score for r in out) > sum(r.base_score for r in out) + 10 * len(out)
    assert class_model.score_held_out(docs_of(spark, [])).count() == 0


def test_every_counted_word_has_a_class(spark):
    # Two made-up languages whose words take turns; only some words are clustered, and few are held by the tasks.
    draw = random.Random(5)
    number = lambda: draw.randrange(10) if draw.random() < 0.8 else draw.randrange(10, 100)
    texts = [" ".join(f"{'ab'[i % 2]}{number()}" for i in range(61)) for _ in range(200)]
    docs = docs_of(spark, [*texts, *ODD])
    words = class_model.vocabulary(docs).cache()
    known = {int(class_model._words(w.encode())[0]): w for t in texts for w in t.split()}
    scores = []
    for common in (20, 60, 1 << 18):
        model, placed = class_model.fit_class_model(docs, words, clustered=20, classes=2, common=common)
        others = {r.word: r for r in placed.collect()}
        assert len(others) == words.count() - 20 and all(others[r.word].n == r.n for r in words.collect() if r.word in others)
        first = {w[0]: {others[h]["class"] for h in others if known.get(h, "")[:1] == w[0]} for w in ("a", "b")}
        assert len(first["a"]) == len(first["b"]) == 1 and first["a"] != first["b"]
        new = docs_of(spark, [*texts[:5], "a1 new words b2 new", "new", None])
        scores.append([r.score for r in class_model.score_texts(new, model, placed).orderBy("doc_id").collect()])
    assert all(math.isclose(x, y, rel_tol=1e-9) for other in scores[1:] for x, y in zip(scores[0], other, strict=True))


def test_token_counts_come_from_the_cache(spark, tmp_path):
    from tokenizers import Tokenizer

    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, cache = Tokenizer.from_file(model), str(tmp_path / "cache")
    texts = [*ODD, "again and again", "again  and\nagain", "again and again"]
    count = lambda t: token_counts.count_tokens(docs_of(spark, t), model, cache, by_word=True).collect()
    expected = {(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    assert {tuple(r) for r in count(texts)} == expected
    stored = spark.read.parquet(cache).count()
    assert {tuple(r) for r in count(texts)} == expected and spark.read.parquet(cache).count() == stored
    count([*texts, "new"])
    assert spark.read.parquet(cache).count() == stored + 1


def test_words_are_counted_afresh_when_the_table_is_full(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_counts, "KNOWN_WORDS", 3)
    counter = token_counts.word_counter(lambda words: [len(w) for w in words])
    assert counter([b"a bb ccc", b"", b" dddd\ta\n"]) == [6, 0, 5] and counter([b"a a"]) == [2] and counter([b"e f gg"]) == [4]


def test_empty_token_table(spark, tmp_path):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert token_counts.count_tokens(docs_of(spark, ["a"]).limit(0), model, str(tmp_path / "cache")).isEmpty()


def test_languages_are_told_apart(spark):
    # Made-up languages with letters of their own.
    draw = random.Random(3)
    text = lambda letters: " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(40))
    rows = [(i, text(("abcde", "defgé", "abgñz")[i % 3]), ("l0", "l1", "l2")[i % 3], "s") for i in range(240)]
    rows += [(300 + i, t, None, "s") for i, t in enumerate([None, "", "12 34 !", "abc"])]
    found = {r.doc_id: r for r in language_id.identify_held_out(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    out = [i for i in range(240) if found[i].held_out]
    assert sum(found[i].lang_pred == f"l{i % 3}" for i in out) >= 0.95 * len(out)
    assert [found[i].lang_pred for i in (300, 301, 302)] == ["und"] * 3 and 0 < found[303].score <= 1


def test_pieces_equal_the_library_and_decode(spark):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=file), sentence_pieces.load_pieces(file)
    texts = [*ODD, "The quick brown fox, jumps. Over!! the l4zy dog's back² 3.14", "aaaaaaaaaa bbbb"]
    both = sentence_pieces.decode_texts(sentence_pieces.encode_texts(docs_of(spark, texts), model), model)
    for row in both.collect():
        assert row.piece_ids == (None if row.text is None else library.encode(row.text))
        assert row.decoded == row.text


def test_texts_are_encoded_once_when_their_ids_are_decoded(spark, capsys):
    model = sentence_pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    sentence_pieces.decode_texts(sentence_pieces.encode_texts(docs_of(spark, ["a b", None]), model), model).explain()
    plan = capsys.readouterr().out
    assert plan.count(" [encode(") == plan.count("encode(") == 1


def test_long_batches_are_handed_on_in_portions(spark, monkeypatch):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=file), sentence_pieces.load_pieces(file)
    texts, steps, arrow_udf = [None, *["a few words of text"] * 50, None, "", "x" * 900, "last", None], [], F.arrow_udf
    monkeypatch.setattr(F, "arrow_udf", lambda step, kind: steps.append(step) or arrow_udf(step, kind))
    sentence_pieces.decode_texts(sentence_pieces.encode_texts(docs_of(spark, texts), model), model)
    encode, decode = steps
    monkeypatch.setattr(sentence_pieces, "PORTION", 200)
    ids = list(encode(iter([pa.array(texts[:9]), pa.array(texts[9:])])))
    whole = pa.chunked_array(ids)
    assert len(ids) > 5 and whole.to_pylist() == [None if t is None else library.encode(t) for t in texts]
    decoded = list(decode(iter([whole.combine_chunks()])))
    assert len(decoded) > 5 and pa.chunked_array(decoded).to_pylist() == texts


def test_unigram_models_encode_like_the_library(spark, tmp_path, monkeypatch):
    model_file = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    import sentencepiece

    # The vocabulary of the given model as a unigram model with made-up scores.
    model = model_file.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    assert not sentence_pieces.is_unigram(file.name)
    draw = random.Random(6)
    for piece in model.pieces:
        piece.score = draw.uniform(-16, -4)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    pieces, library = sentence_pieces.load_pieces(str(path)), sentencepiece.SentencePieceProcessor(model_file=str(path))
    texts = [t for t in ODD if t] + ["The quick brown fox, jumping: 12.5 % of them 漢字 \u0a03!", "unbelievable internationalization"]
    for size in (sentence_pieces.DICTIONARY, 1):
        monkeypatch.setattr(sentence_pieces.word_dictionary, "__defaults__", ("text", size))
        found = sentence_pieces.encode_texts(docs_of(spark, texts), pieces).collect()
        assert {r.doc_id: r.piece_ids for r in found} == dict(enumerate(library.encode(texts)))


def test_lattice_finds_the_best_unigram_path(spark):
    scores = {"a": -2.0, "b": -2.5, "ab": -3.0, "ba": -2.2, "aba": -6.0, "bb": -1.0}
    words = ["".join(w) for n in range(1, 6) for w in itertools.product("ab", repeat=n)]

    def best(word):
        return max([scores[word[:k]] + (best(word[k:]) if word[k:] else 0) for k in range(1, 4) if word[:k] in scores and k <= len(word)])

    table = spark.createDataFrame(list(scores.items()), "piece string, score double")
    found = {r.word: r.pieces for r in sentence_pieces.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), table, unigram=True).collect()}
    assert all("".join(found[w]) == w and math.isclose(sum(scores[p] for p in found[w]), best(w)) for w in words)


@pytest.mark.parametrize(
    "url, host, path, rule, verdict",
    [
        ("http://A.Example.ORG/es/x?y", "a.example.org", "/es/x", "example.org/es/", "block"),
        ("https://example.org/en/12#z", "example.org", "/en/12", "example.org/en/1", "block"),
        ("x://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://b.org", "b.org", "", None, "allow"),
        ("http://spam-farm.net/a", "spam-farm.net", "/a", None, "block"),
        ("http://spammer.net?u=http://x.com/de/", "spammer.net", "", None, "allow"),
        ("no url", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_url_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "x")], "page_id long, url string, host string")
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block")]
    assert [tuple(r) for r in url_filter.judge_urls(pages, rules).collect()] == [(1, host, path, rule, verdict)]


def test_cascade_is_exact(spark):
    keys = spark.range(6000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 5 == 0).alias("listed"))
    cascade = url_filter.build_cascade(keys)
    assert len(cascade.levels) > 1
    found = keys.select("listed", url_filter.in_cascade(keys, cascade, F.col("key")).alias("found"))
    assert found.where("listed <> found").count() == 0
    assert url_filter.build_cascade(keys.where("not listed")).levels == ()
