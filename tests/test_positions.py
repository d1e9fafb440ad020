"""Key positions and totals against a brute-force count, for both methods and many bucket widths."""

from __future__ import annotations

import random

import pytest

from ledgermatch.operators.ordinals import keyed_positions, window_positions


def sample_lines(seed: int, n: int = 200):
    """Random lines over few keys; key 'hot' holds about a third of them."""
    rng = random.Random(seed)
    rows, next_id = [], {"Invoice": 0, "Portal": 0}
    for _ in range(n):
        side = rng.choice(["Invoice", "Portal"])
        next_id[side] += rng.randint(1, 4)
        key = "hot" if rng.random() < 0.35 else rng.choice(["a", "b", "c", "d"])
        rows.append((side, next_id[side], key, rng.randint(-5, 20), rng.random() < 0.6))
    return rows


def brute_force(rows):
    out = {}
    for side, row_id, key, value, elig in rows:
        mine = [r for r in rows if r[0] == side and r[2] == key]
        other = [r for r in rows if r[0] != side and r[2] == key]
        k = sum(1 for r in mine if r[1] <= row_id)
        other_k = []
        for r in other:
            pos = sum(1 for q in other if q[1] <= r[1])
            if r[4]:
                other_k.append(pos)
        out[(side, row_id)] = (
            k,
            len(mine),
            len(other),
            sum(r[3] for r in mine),
            sum(r[3] for r in other),
            min(other_k) if other_k else None,
            min(r[1] for r in mine),
        )
    return out


SCHEMA = "Datasource string, row_id bigint, key string, value bigint, elig boolean"


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("width", [1, 3, 17, 1 << 20])
def test_bucketed_positions_match_brute_force(spark, seed, width):
    rows = sample_lines(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = keyed_positions(df, ["key"], value="value", eligible="elig", width=width, with_first=True).collect()
    expected = brute_force(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.k, r.n_own, r.n_other, r.t_own, r.t_other, r.k_elig_other, r.first) == expected[
            (r.Datasource, r.row_id)
        ]


@pytest.mark.parametrize("seed", [4, 5])
def test_window_positions_match_brute_force(spark, seed):
    rows = sample_lines(seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition("key")
    got = window_positions(df, ["key"], value="value", eligible="elig", with_first=True).collect()
    expected = brute_force(rows)
    for r in got:
        assert (r.k, r.n_own, r.n_other, r.t_own, r.t_other, r.k_elig_other, r.first) == expected[
            (r.Datasource, r.row_id)
        ]


def test_single_ledger_positions(spark):
    rows = [("x", 5), ("x", 2), ("y", 9), ("x", 7)]
    df = spark.createDataFrame(rows, "key string, row_id bigint")
    got = {r.row_id: (r.k, r.n_own) for r in keyed_positions(df, ["key"], side=None, width=2).collect()}
    assert got == {2: (1, 3), 5: (2, 3), 7: (3, 3), 9: (1, 1)}
