"""Corpus operators against brute force, exact round trips and other tokenizers.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgermatch.llm import bytes_dedup, fingerprints, jaccard, language, mixing, packing, passages, quality, sharding, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 900, n)]


@pytest.fixture(scope="module")
def texts():
    shared, near = prose(1, 80), prose(2, 300)
    changed = near[:150] + ["other"] + near[151:]
    return {
        1: " ".join(prose(3, 60) + shared),
        2: "\n".join(prose(4, 70) + shared + prose(5, 20)),
        3: " ".join(near),
        4: " ".join(changed),
        5: " ".join(near),
        6: "",
        7: None,
        8: "a  b\t c",
        9: "same same same line\nsame same same line\n| # %",
        10: "ab" * 400,
        11: "été " * 60,
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(spark):
    """Missing ids and texts, and rows that repeat."""
    rows = [(None, "x y", None, None, None), (1, None, None, None, None), (1, "x y", "en", "s", 3), (1, "x y", "en", "s", 3)]
    return spark.createDataFrame(rows, SCHEMA)


def test_passages_match_brute_force(docs, texts):
    got = {r.doc_id: r for r in passages.remove_passages(docs).collect()}
    first = {}
    for i, text in texts.items():
        words = (text or "").encode().split()
        gone = set()
        for j in range(len(words) - 49):
            if first.setdefault(tuple(words[j : j + 50]), i) < i:
                gone.update(range(j, j + 50))
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))
        assert (got[i].text or "").encode().split() == [w for j, w in enumerate(words) if j not in gone]
    assert got[5].n_removed == 300 and got[2].n_removed == 80


@pytest.mark.parametrize(("crowd", "sorted_bytes"), [(bytes_dedup.CROWD, bytes_dedup.SORTED_BYTES), (bytes_dedup.CROWD, 1), (1, 1)])
def test_bytes_match_brute_force(docs, texts, monkeypatch, crowd, sorted_bytes):
    monkeypatch.setattr(bytes_dedup, "SORTED_BYTES", sorted_bytes)
    got = {r.doc_id: r for r in bytes_dedup.remove_repeats(docs, crowd=crowd).collect()}
    seen = set()
    for i, text in texts.items():
        data, gone = (text or "").encode(), set()
        for j in range(len(data) - 99):
            if data[j : j + 100] in seen:
                gone.update(range(j, j + 100))
            seen.add(data[j : j + 100])
        assert (got[i].n_bytes, got[i].n_removed) == (len(data), len(gone))
        assert bytes(got[i].kept) == bytes(b for j, b in enumerate(data) if j not in gone)


def test_near_duplicates_share_a_component(docs, texts):
    found = {r.place: r for r in jaccard.near_duplicates(docs).collect()}
    assert [found[i].component for i in (3, 4, 5)] == [3, 3, 3]
    assert all(found[i].component == i for i in texts if i not in (4, 5))
    assert found[6].n_shingles == found[7].n_shingles == 0 and found[8].n_shingles == 1
    assert {r.doc_id for r in jaccard.one_of_each(docs).collect()} == set(texts) - {4, 5}


def test_different_texts_without_ids_or_under_one_id_stay(spark):
    texts = [" ".join(prose(seed, 40)) for seed in range(20, 24)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (2, texts[3])]
    kept = jaccard.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, texts[0]), (0, texts[1]), (1, texts[2]), (1, texts[3])])


def test_very_long_white_space_is_encoded():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    encode = packing.encoder(vocabulary)
    model = packing.tokenizers.Tokenizer.from_str(vocabulary)
    for text in ("a" + " " * 1_200_000 + "b", "a" + " \n" * 30_000 + "b c", "a b " * 20_000):
        assert encode(text) == model.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token(docs, texts):
    pieces = packing.pack_documents(docs.sparkSession, docs, capacity=packing.Capacity(tokens=128)).toPandas()
    tokenizers = pytest.importorskip("tokenizers")
    model = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in texts.items():
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = pieces[pieces.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 128).all()
        assert [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 128


def test_packing_respects_every_capacity():
    lengths = np.random.default_rng(6).integers(1, 100, 500)
    for score in ("norm", "dot"):
        sequence, _ = packing.best_fit(lengths, packing.Capacity(100, 3, 5000, score=score))
        for own in (lengths[sequence == s] for s in set(sequence)):
            assert len(own) == 1 or (own.sum() <= 100 and len(own) <= 3 and (own**2).sum() <= 5000)


def test_quality_measures(docs):
    got = {r.doc_id: r.measures for r in quality.measure(docs).collect()}
    assert (got[9].n_words, got[9].n_symbols, got[9].n_dup_lines, got[9].n_repeat_words) == (11, 3, 1, 8)
    assert got[7].n_words == 0 and got[11].word_chars == 180
    kept = {r.doc_id for r in quality.passing_documents(docs).collect()}
    assert kept == {1, 2, 3, 4, 5}
    alone = {r.rule: r for r in quality.ablation(quality.ledger(docs), quality.BASE).collect()}
    assert alone["too_few_words"].n_failed == 5 and alone["repeated_phrases"].n_rejected_alone == 1


def test_shards_are_even_and_keep_copies_together(spark):
    docs = spark.range(403).select(F.col("id").alias("doc_id"), F.concat(F.lit("t"), (F.col("id") % 150).cast("string")).alias("text"))
    rows = sharding.shard_documents(docs, shards=4).toPandas()
    sizes = rows.groupby("shard").slot.agg(["size", "max", "nunique"])
    assert sorted(sizes["size"]) == [100, 101, 101, 101] and (sizes["max"] + 1 == sizes["nunique"]).all()
    assert (rows.groupby("text_crc32").shard.nunique() > 1).sum() <= 15


def test_large_groups_stay_whole_beside_one_that_overfills_a_shard(spark):
    text = F.when(F.col("id") < 12_000, "most").when(F.col("id") < 27_000, F.concat(F.lit("g"), (F.col("id") % 6).cast("string"))).otherwise(F.col("id").cast("string"))
    rows = sharding.shard_documents(spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text")), shards=4).toPandas()
    assert sorted(rows.doc_id) == list(range(30_000))
    assert all(sorted(slots) == list(range(7_500)) for _, slots in rows.groupby("shard").slot)
    assert (rows[rows.doc_id.between(12_000, 26_999)].groupby("text_crc32").shard.nunique() == 1).all()


def test_language_of_held_out_texts(spark):
    words = {"en": "the and of that with which from".split(), "de": "der und ist nicht eine mit auch".split()}
    draw = np.random.default_rng(7)
    rows = [(i, " ".join(draw.choice(words[lang], 30)), lang) for i in range(120) for lang in words]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(docs, docs.where("doc_id < 80")).join(docs.select("doc_id", "lang").distinct(), "doc_id")
    assert found.where("doc_id >= 80 and lang_pred = lang").count() == found.where("doc_id >= 80").count() / 2
    none = language.identify(spark.createDataFrame([(1, "12 %"), (2, None)], "doc_id long, text string"), docs)
    assert {(r.lang_pred, r.score) for r in none.collect()} == {("und", 0.0)}


def test_token_counts_match_a_unigram_tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    pieces = [("▁", -3.0), ("a", -2.0), ("b", -2.0), ("ab", -4.0), ("▁a", -4.0), ("ba", -3.5), ("▁▁", -5.0)]
    vocabulary = [("<unk>", 0.0), *((f"<0x{i:02X}>", -99.0) for i in range(256)), *pieces]
    model = tokenizers.Tokenizer(tokenizers.models.Unigram(vocabulary, 0, True))
    model.pre_tokenizer = tokenizers.pre_tokenizers.Metaspace(prepend_scheme="always", split=False)
    counts = token_counts.WordCounts(pieces)
    for text in ("", "a", "abab  ba", " b ", "aéb", "   ", "ab\nab"):
        assert counts.of(text)[0] == len(model.encode(text).ids), text


def test_fingerprints_follow_edits(docs, texts):
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    order = sorted(texts, reverse=True)
    for i, after in zip(order, order[1:] + order[:1]):
        text, following = texts[i] or "", texts[after] or ""
        edited = text[: len(text) - len(text) // 3] + following[: len(text) // 3]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[3].fingerprint == got[5].fingerprint and got[4].near_next > 0.8 > got[3].near_next


@pytest.mark.parametrize("tasks", [1, 7, 300])
def test_fingerprints_do_not_depend_on_tasks(spark, monkeypatch, tasks):
    """Single documents, empty tasks and documents without ids: each is compared with the one after it in the whole table."""
    texts = [" ".join(prose(i, 5 + 9 * (i % 7))) if i % 11 else None for i in range(120)]
    rows = [(i if i < 100 else None, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    ties = {r.text: r.tie for r in docs.select("text", F.xxhash64("text").alias("tie")).collect()}
    order = sorted(rows, key=lambda row: (row[0] is not None, -(row[0] or 0), ties[row[1]]))
    names = [text or "" for _, text in order]
    compared = fingerprints.compared([i for i, _ in order], names + names[:1])
    expected = [tuple(x.hex() if isinstance(x, bytes) else x for x in row) for row in compared]
    by_range = type(docs).repartitionByRange
    monkeypatch.setattr(type(docs), "repartitionByRange", lambda df, *columns: by_range(df, tasks, *columns))
    got = [tuple(row) for row in fingerprints.compare_with_edits(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_mixing_meets_its_targets(spark):
    rows = [(i, f"plain words {i} " + ("vile awful nasty cruel" if i % 4 == 0 else "kind gentle warm calm")) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where("doc_id < 120")
    got = mixing.mix(docs, labels, {"clean": 1.0, "poor": 0.0, "toxic": 0.0}).toPandas()
    assert (got.copies == (got.doc_id % 4 != 0)).all()


def test_rare_text_with_target_zero_goes(spark):
    kinds = {"clean": (0.998, 0.001, 0.001), "poor": (0.01, 0.98, 0.01), "toxic": (0.02, 0.01, 0.97)}
    rows = [(kind, 100, list(kinds[kind])) for i in range(3000) for kind in ["toxic" if i % 1000 == 0 else "poor" if i % 20 == 1 else "clean"]]
    rows += [("certain", 100, [0.0, 0.0, 1.0])]
    docs = spark.createDataFrame(rows, "kind string, n_tokens long, chance array<double>")
    rated = docs.withColumn("rate", mixing.fit_rates(docs)).groupBy("kind").agg(F.min("rate").alias("low"), F.max("rate").alias("high"))
    got = {r.kind: r for r in rated.collect()}
    assert got["toxic"].high == got["certain"].high == 0
    assert 0.95 < got["clean"].low <= got["clean"].high < 1.05 and 0.3 < got["poor"].low <= got["poor"].high < 0.5


def test_odd_rows_and_empty_tables(odd):
    jobs = {
        "packing": lambda d: packing.pack_documents(d.sparkSession, d),
        "near": jaccard.near_duplicates,
        "first": jaccard.one_of_each,
        "passages": passages.remove_passages,
        "bytes": bytes_dedup.remove_repeats,
        "quality": quality.ledger,
        "shards": sharding.shard_documents,
        "language": lambda d: language.identify(d, d),
        "fingerprints": fingerprints.compare_with_edits,
    }
    for name, job in jobs.items():
        assert job(odd).count() == (2 if name == "first" else 4), name
        assert job(odd.limit(0)).count() == 0, name
