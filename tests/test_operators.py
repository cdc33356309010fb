"""Operators against brute-force answers on small made-up inputs with skew, ties and nulls."""

import random

from compare import rows_of_spark, same_rows

from mercato.operators.dedup import smallest_row_per_key
from mercato.operators.ids import consecutive_ids
from mercato.operators.joins import bounded_broadcast, fits, hot_key_join, hot_keys
from mercato.operators.quantiles import exact_quantiles, nearest_rank


def _skewed_rows(n=3000, seed=3):
    # Made-up rows: one key holds about a third of them, values repeat a lot, some are null.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.34 else f"k{rnd.randint(0, 60):02d}"
        value = None if rnd.random() < 0.02 else round(rnd.choice([1.0, 2.5, 2.5, 7.25]) * rnd.randint(1, 40), 2)
        rows.append((key, f"o{rnd.randint(0, 900):04d}", value))
    return rows


def test_exact_quantiles_match_nearest_rank(spark):
    rows = _skewed_rows() + [(None, "o1", v) for v in (3.0, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "g string, o string, v double")
    probs = [0.0, 0.01, 0.5, 0.9, 0.99, 1.0]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    groups = {}
    for g, _, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        values.sort()
        r = got[g]
        assert r.n == len(values) and r.max == values[-1]
        for i, p in enumerate(probs):
            assert r[f"q{i}"] == values[nearest_rank(p, len(values)) - 1], (g, p)


def test_hot_key_join_equals_plain_join(spark):
    rows = _skewed_rows()
    big = spark.createDataFrame(rows, "g string, o string, v double")
    lookup = spark.createDataFrame([(f"k{i:02d}", f"name{i}") for i in range(0, 61, 2)] + [("hot", "H")], "g string, name string")
    hot = hot_keys(big, "g", 0.2)
    assert [r.g for r in hot.collect()] == ["hot"]
    for how in ("inner", "left"):
        want = rows_of_spark(big.join(lookup, "g", how))
        got = rows_of_spark(hot_key_join(big, lookup, "g", how, hot, buckets=8, spread_by=["o"]))
        assert same_rows(got, want) is None, how


def test_consecutive_ids_equal_global_numbering(spark):
    rnd = random.Random(5)
    # Made-up rows: most fall on one busy day, with exact repeats and null second keys.
    rows = [
        (20170101 if rnd.random() < 0.6 else rnd.choice([20170102, 20170103, None]),
         rnd.choice([None, "a", "ab", "b", "ba", "c"]) if rnd.random() < 0.9 else None,
         rnd.randint(0, 3))
        for _ in range(800)
    ]
    df = spark.createDataFrame(rows, "d int, s string, x int")
    key = lambda t: tuple((v is not None, v) for v in t)
    expected = sorted(rows, key=key)
    # Few partitions, then enough to split the busy day many ways.
    for partitions in (None, 1, 40):
        got = consecutive_ids(df.repartition(7), ["d", "s", "x"], "id", partitions=partitions).collect()
        assert sorted(r.id for r in got) == list(range(1, len(rows) + 1))
        by_id = sorted(got, key=lambda r: r.id)
        assert [(r.d, r.s, r.x) for r in by_id] == expected


def test_smallest_row_per_key_prefers_nulls_then_code_points(spark):
    # Made-up conflicting rows for one key.
    df = spark.createDataFrame(
        [("k", "b", 1), ("k", None, 9), ("k", "a", 2), ("j", "é", 1), ("j", "z", 1)], "id string, t string, n int"
    )
    got = {r.id: (r.t, r.n) for r in smallest_row_per_key(df, ["id"]).collect()}
    assert got == {"k": (None, 9), "j": ("z", 1)}


def test_bounded_broadcast_checks_size(spark):
    small = spark.range(10)
    assert fits(small, 10) and not fits(small, 9)
    assert bounded_broadcast(spark.range(5), 4).count() == 5
