"""Lexical search, vector search and the filter audit against brute force.  All texts, vectors and labels are made up for the tests."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest

from ledgermatch.llm import filter_audit, lexical_search, vector_search

DOCS = "doc_id long, text string, source string, rank int"


def made_up_text(rng: np.random.Generator, n: int) -> str:
    return " ".join(f"Wort{x}" if x % 7 else f"été,{x}" for x in rng.zipf(1.4, n) % 400)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    out = {i: made_up_text(rng, int(rng.integers(1, 500))) for i in range(150)}
    out |= {150: None, 151: "", 152: " .,;", 153: "Ä" * 3000, 154: "x " * 40000, 155: out[3], 156: out[3], 157: out[3], 158: "# " + out[4]}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "web", "books"][i % 3], 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


def terms(text: str | None) -> list[str]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def brute_force_ranks(texts: dict, items: dict, k: int = 20) -> dict:
    counts = {i: Counter(terms(t)) for i, t in texts.items()}
    counts = {i: c for i, c in counts.items() if c}
    n, length = len(counts), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = {}
    for item, text in items.items():
        scores = []
        for doc, c in counts.items():
            m = 75 + 25 * c.total() * n // length
            weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text)]
            scores.append((-sum(weights), doc))
        out[item] = [(doc, -score) for score, doc in sorted(scores)[:k] if score < 0]
    return {item: found for item, found in out.items() if found}


@pytest.mark.parametrize("largest_sum, tile_items", [(lexical_search.LARGEST_SUM, 256), (5000, 2)])
def test_lexical_ranks_match_brute_force(spark, docs, texts, monkeypatch, largest_sum, tile_items):
    monkeypatch.setattr(lexical_search, "LARGEST_SUM", largest_sum)
    monkeypatch.setattr(lexical_search, "TILE_ITEMS", tile_items)
    items = {1: texts[3], 2: "wort1 WORT2 unknown wort1", 3: None, 4: "…", 5: "X x ä", 6: made_up_text(np.random.default_rng(6), 300)}
    table = spark.createDataFrame([(i, t, 1) for i, t in items.items()] + [(2, items[2], 1)], "item_id long, text string, doc_id int")
    found = {}
    for row in lexical_search.rank_documents(docs, table).orderBy("item_id", "rank").collect():
        found.setdefault(row.item_id, []).append((row.doc_id, row.score))
        assert row["rank"] == len(found[row.item_id])
    assert found == brute_force_ranks(texts, items)


def test_more_item_terms_take_more_passes(spark, docs, texts, monkeypatch):
    items = {i: texts[i] for i in range(12)}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    monkeypatch.setattr(lexical_search, "TERMS_PER_PASS", 200)
    found = lexical_search.rank_documents(docs, table, k=3).collect()
    assert {(r.item_id, r.doc_id, r.score) for r in found} == {(i, *f) for i, fs in brute_force_ranks(texts, items, 3).items() for f in fs}


def test_lexical_search_of_odd_tables(spark, docs):
    items = spark.createDataFrame([(None, "wort1"), (None, None)], "item_id long, text string")
    assert {r.item_id for r in lexical_search.rank_documents(docs, items).collect()} == {None}
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    lost = spark.createDataFrame([(None, "wort1"), (None, "wort1"), (4, "wort1"), (5, "other")], "doc_id long, text string")
    found = lexical_search.rank_documents(lost, items).orderBy("rank").collect()
    assert [r.doc_id for r in found] == [4, None, None]


def test_filter_audit_matches_every_order_run_by_itself(spark, docs, texts):
    rng = np.random.default_rng(8)
    marks = {i: (int(rng.integers(2)), int(rng.integers(2))) for i in texts if i % 2}
    labels = spark.createDataFrame([(i, *m, "x") for i, m in marks.items()], "doc_id long, quality int, toxic int, part string")
    fails, seen = {}, set()
    for i, text in texts.items():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.add(text)
    expected = {}
    for part in ("", "web", "books"):
        own = [i for i in texts if [None, "web", "books"][i % 3] == (part or None)]
        credit = Counter()
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i in left if fails[i][name]]
                left = [i for i in left if not fails[i][name]]
                credit[name] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(fails[i][name] for i in own) - len(gone), sum(fails[i][name] and sum(fails[i].values()) == 1 for i in own),
                    sum(marks.get(i, (0, 0))[0] for i in gone), sum(marks.get(i, (0, 0))[1] for i in gone),
                ]
        for key in [key for key in expected if key[0] == part]:
            expected[key].append(credit[key[1][key[2] - 1]])
    found = {tuple(r[:3]): list(r[3:]) for r in filter_audit.audit(docs, labels).collect()}
    assert found == expected
    assert filter_audit.audit(docs.limit(0), labels).count() == 0


def test_bits_are_counted_by_position():
    words = np.random.default_rng(1).integers(0, 2**32, 1000, dtype=np.uint32)
    for n in (0, 1, 2, 3, 7, 1000):
        assert filter_audit.positional_counts(words[:n]).tolist() == [int((words[:n] >> b & 1).sum()) for b in range(32)]


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = b"one two  three\ntwo four" * 9
    whole = filter_audit.count_words(text)
    for size in (1, 2, 3, 5, 8, 50):
        monkeypatch.setattr(filter_audit, "PIECE_BYTES", size)
        assert filter_audit.count_words(text) == whole


def test_vector_search_finds_the_nearest(spark, monkeypatch):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3000, 40)) + 0.2
    points[100:400] = points[100]
    rows = [(i, p.tolist(), "label") for i, p in enumerate(points)]
    rows += [(3000, None, ""), (3001, [0.0] * 40, ""), (3002, [math.nan] * 40, ""), (3003, [None] + [1.0] * 39, ""), (3004, [1.0] * 3, ""), (None, [9.0] * 40, "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string").repartition(4)
    monkeypatch.setattr(vector_search, "QUERY_NUMBERS_PER_PASS", 4000)
    found = {}
    for row in vector_search.nearest(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
        assert row["rank"] == len(found[row.query_id])
        assert row.score == pytest.approx(float(points[row.query_id] @ points[row.vec_id]), rel=1e-12)
    hits = 0
    for query in range(0, 3000, 20):
        scores = points @ points[query]
        scores[100:400] = scores[100]
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        hits += len(set(order) & set(found.pop(query)))
    assert not found and hits >= 0.97 * 20 * 150
    small = table.where("vec_id < 3 or vec_id >= 3000")
    assert {(r.query_id, r.vec_id) for r in vector_search.nearest(small, small.where("vec_id = 0")).collect()} == {(0, 1), (0, 2)}
    assert vector_search.nearest(table.limit(0), table).count() == 0
