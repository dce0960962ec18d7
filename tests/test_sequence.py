"""The chunked ordered scan against a plain Python scan of the same rows."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from rookery.operators.sequence import runs, sequence_scan


def _rows(seed: int = 7):
    rng = random.Random(seed)
    rows = []
    # One hot key holding most rows, a NULL key, and a few small keys.
    for i in range(600):
        key = "hot" if i % 3 else rng.choice(["a", "b", None])
        value = rng.choice([None, -3, 0, 2, 5])
        rows.append((key, rng.randint(0, 40), i, value))
    return rows


def _brute(rows):
    by_key = defaultdict(list)
    for key, day, ident, value in rows:
        by_key[key].append((day, ident, value))
    out = {}
    for key, items in by_key.items():
        items.sort(key=lambda r: (r[0], r[1]))
        total, best, values = 0, None, []
        for pos, (day, ident, value) in enumerate(items, start=1):
            excl_max = best
            total += value or 0
            if value is not None:
                best = value if best is None else max(best, value)
            lag2 = values[-2] if len(values) >= 2 else None
            values.append(value)
            out[ident] = (pos, total, best, excl_max, lag2)
    return out


def test_scan_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, day int, ident int, v int")
    scanned = sequence_scan(
        df, ["k"], [F.col("day"), F.col("ident")], F.floor(F.col("day") / 3),
        sums={"total": (F.col("v"), True)},
        maxes={"best": (F.col("v"), True), "before": (F.col("v"), False)},
        lags={"lag2": (F.col("v"), 2)})
    got = {r["ident"]: (r["seq"], r["total"], r["best"], r["before"], r["lag2"])
           for r in scanned.collect()}
    assert got == _brute(rows)


def test_scan_ignores_input_partitioning(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "k string, day int, ident int, v int")
    args = (["k"], [F.col("day"), F.col("ident")], F.floor(F.col("day") / 5))
    one = sequence_scan(df.coalesce(1), *args, sums={"t": (F.col("v"), True)})
    many = sequence_scan(df.repartition(9), *args, sums={"t": (F.col("v"), True)})
    def by_ident(df):
        return {r["ident"]: (r["seq"], r["t"]) for r in df.collect()}
    assert by_ident(one) == by_ident(many)


def test_runs_label_maximal_runs(spark):
    labels = ["W", "W", "L", "D", "L", "W", "W", "W"]
    df = spark.createDataFrame([("p", i, lab) for i, lab in enumerate(labels)],
                               "k string, i int, label string")
    out = runs(df, ["k"], [F.col("i")], F.floor(F.col("i") / 2), F.col("label"))
    got = [(r["i"], r["run_start"], r["run_pos"]) for r in out.orderBy("i").collect()]
    assert got == [(0, 1, 1), (1, 1, 2), (2, 3, 1), (3, 4, 1), (4, 5, 1),
                   (5, 6, 1), (6, 6, 2), (7, 6, 3)]
