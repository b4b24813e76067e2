"""Distributed helpers: positions, dense ids, running totals and the hot-key ledger path."""

import datetime as dt
import random

from pyspark.sql import functions as F
from bazaar.plans import ids, ranking


def _skewed(spark, n=6000, parts=13):
    rng = random.Random(7)
    # Key 1 holds a third of the rows; values are signed.
    rows = [(1 if i % 3 == 0 else rng.randrange(2, 60), i * 7 + rng.randrange(7), rng.randrange(-500, 700))
            for i in range(n)]
    return spark.createDataFrame(rows, "k long, s long, v long").repartition(parts), rows


def test_running_totals_match_python(spark):
    df, rows = _skewed(spark)
    got = {(r.k, r.s): r._prefix for r in ranking.running_totals(df, "k", "s", "v").collect()}
    want, totals = {}, {}
    for k, s, v in sorted(rows, key=lambda r: (r[0], r[1])):
        totals[k] = want[(k, s)] = totals.get(k, 0) + v
    assert got == want


def test_positions_and_ids_ignore_partitioning(spark):
    df, rows = _skewed(spark)
    pos = {(r.k, r.s): r.position for r in ranking.positions_within(df, ["k"], [F.col("s").desc()]).collect()}
    for k in {r[0] for r in rows}:
        mine = sorted((s for kk, s, _ in rows if kk == k), reverse=True)
        assert [pos[(k, s)] for s in mine] == list(range(1, len(mine) + 1))
    a = {r.s: r.id for r in ids.assign_dense_ids(df.repartition(3), [F.col("s")], 100).collect()}
    b = {r.s: r.id for r in ids.assign_dense_ids(df.repartition(17), [F.col("s")], 100).collect()}
    assert a == b and sorted(a.values()) == list(range(101, 101 + len(rows)))


def test_running_last_matches_python(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        k = 1 if i % 2 else rng.randrange(2, 30)
        rows.append((k, i, rng.choice([None, None, "a", "b", "c"]), rng.choice([None, f"x{i}"])))
    df = spark.createDataFrame(rows, "k long, s long, u string, w string").repartition(9)
    got = {(r.k, r.s): (r.u, r.w) for r in ranking.running_last(df, "k", "s", ["u", "w"]).collect()}
    before = {(r.k, r.s): (r.u, r.w)
              for r in ranking.running_last(df, "k", "s", ["u", "w"], with_current=False).collect()}
    last, want, want_before = {}, {}, {}
    for k, s, u, w in sorted(rows, key=lambda r: (r[0], r[1])):
        cur = last.setdefault(k, [None, None])
        want_before[(k, s)] = tuple(cur)
        cur[0] = u if u is not None else cur[0]
        cur[1] = w if w is not None else cur[1]
        want[(k, s)] = tuple(cur)
    assert got == want
    assert before == want_before


def test_cluster_settings_scale_with_input():
    from bazaar.session import cluster_settings
    big = cluster_settings(100 * 1024 ** 4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    small = cluster_settings(10 * 1024 ** 2, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert big["spark.sql.adaptive.enabled"] == "true"
