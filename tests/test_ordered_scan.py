"""The bucketed ordered scan against a plain window over the whole group."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tickstream.operators.ordered import ordered_scan


def test_matches_plain_window(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        g = rng.choice(["hot"] * 8 + ["a", "b", None])
        rows.append((g, rng.randint(0, 400), i, rng.choice([None, rng.randint(-50, 50)])))
    df = spark.createDataFrame(rows, "g string, o long, tie long, v long")
    got = ordered_scan(df, ["g"], ["o", "tie"], previous=["v"], prior_max=["v"], running_sum=["v"], rows_per_bucket=97)
    w = Window.partitionBy("g").orderBy("o", "tie")
    exp = df.select(
        "g", "o", "tie", "v",
        F.lag("v").over(w).alias("prev_v"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prior_max_v"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run_v"),
    )
    cols = ["g", "o", "tie", "v", "prev_v", "prior_max_v", "run_v"]
    def key(r):
        return (r[0] or "", r[1], r[2])

    assert sorted((tuple(r[c] for c in cols) for r in got.collect()), key=key) == sorted(
        (tuple(r[c] for c in cols) for r in exp.collect()), key=key
    )
