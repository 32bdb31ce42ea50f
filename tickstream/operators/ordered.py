"""Ordered scans within groups that stay balanced when one group is huge.

A plain ``Window.partitionBy(group).orderBy(order)`` puts every row of a group
into one task.  When a single feed, partition or symbol holds a third of the
data, that task is the job.  ``ordered_scan`` instead splits each group into
buckets of roughly ``rows_per_bucket`` rows along its first order column,
scans every bucket with an ordinary window, and carries state across bucket
boundaries from a small per-bucket summary:

* ``previous`` - the value of the preceding row in order (``lag``);
* ``prior_max`` - the greatest value over all preceding rows;
* ``running_sum`` - the sum over all rows up to and including this one.

Buckets are ranges of the first order column, so rows that tie on it share a
bucket and later order columns break ties inside the bucket.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 2_000_000


def _numeric(c: Column, dtype: str) -> Column:
    if dtype.startswith("timestamp"):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    if dtype == "date":
        return F.unix_date(c).cast("double")
    return c.cast("double")


def ordered_scan(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    previous: Sequence[str] = (),
    prior_max: Sequence[str] = (),
    running_sum: Sequence[str] = (),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Adds ``prev_<c>``, ``prior_max_<c>`` and ``run_<c>`` columns.

    ``prev_<c>`` and ``prior_max_<c>`` are null on the first row of a group.
    The order must be total within a group for ``previous`` to be
    deterministic; callers add tie-breaking columns.
    """
    group = list(group)
    order = list(order)
    dtypes = dict(df.dtypes)
    o1 = _numeric(F.col(order[0]), dtypes[order[0]])

    stats = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(o1).alias("_lo"),
        F.max(o1).alias("_hi"),
    )
    n_buckets = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(float(rows_per_bucket))))
    stats = stats.select(*group, "_lo", "_hi", n_buckets.alias("_nb"))

    # Null-safe equality so that a null group key is a group of its own.
    cond = [df[g].eqNullSafe(stats[g]) for g in group]
    joined = df.join(stats, cond, "left").select(df["*"], stats["_lo"], stats["_hi"], stats["_nb"])
    span = F.col("_hi") - F.col("_lo")
    frac = F.when(span > 0, (o1 - F.col("_lo")) / span).otherwise(F.lit(0.0))
    bucket = F.least(F.col("_nb") - 1, F.floor(frac * F.col("_nb"))).cast("long")
    bucket = F.coalesce(bucket, F.lit(0).cast("long"))
    rows = joined.withColumn("_b", bucket).drop("_lo", "_hi", "_nb")

    w = Window.partitionBy(*group, "_b").orderBy(*order)
    w_before = w.rowsBetween(Window.unboundedPreceding, -1)
    w_upto = w.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_rn", F.row_number().over(w))
    for c in previous:
        rows = rows.withColumn(f"_in_prev_{c}", F.lag(c).over(w))
    for c in prior_max:
        rows = rows.withColumn(f"_in_max_{c}", F.max(c).over(w_before))
    for c in running_sum:
        rows = rows.withColumn(f"_in_sum_{c}", F.sum(c).over(w_upto))

    if not (previous or prior_max or running_sum):
        return rows.drop("_b", "_rn")

    # One summary row per bucket: its last row's values, its max and its sum.
    order_struct = F.struct(*[F.col(o) for o in order])
    aggs = []
    for c in previous:
        aggs.append(F.max_by(F.struct(F.col(c).alias("v")), order_struct)["v"].alias(f"_last_{c}"))
    for c in prior_max:
        aggs.append(F.max(c).alias(f"_bmax_{c}"))
    for c in running_sum:
        aggs.append(F.sum(c).alias(f"_bsum_{c}"))
    tails = rows.groupBy(*group, "_b").agg(*aggs)
    wb = Window.partitionBy(*group).orderBy("_b")
    wb_before = wb.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for c in previous:
        carry_cols.append(F.lag(f"_last_{c}").over(wb).alias(f"_carry_prev_{c}"))
    for c in prior_max:
        carry_cols.append(F.max(f"_bmax_{c}").over(wb_before).alias(f"_carry_max_{c}"))
    for c in running_sum:
        carry_cols.append(F.sum(f"_bsum_{c}").over(wb_before).alias(f"_carry_sum_{c}"))
    carry = tails.select(*group, "_b", *carry_cols)

    cond = [rows[g].eqNullSafe(carry[g]) for g in group] + [rows["_b"] == carry["_b"]]
    out = rows.join(carry, cond, "left").select(rows["*"], *[carry[c] for c in carry.columns if c.startswith("_carry_")])
    for c in previous:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.col("_rn") == 1, F.col(f"_carry_prev_{c}")).otherwise(F.col(f"_in_prev_{c}")),
        )
    for c in prior_max:
        inside, carried = F.col(f"_in_max_{c}"), F.col(f"_carry_max_{c}")
        out = out.withColumn(
            f"prior_max_{c}",
            F.when(inside.isNull(), carried).when(carried.isNull(), inside).otherwise(F.greatest(inside, carried)),
        )
    for c in running_sum:
        inside, carried = F.col(f"_in_sum_{c}"), F.col(f"_carry_sum_{c}")
        out = out.withColumn(
            f"run_{c}",
            F.when(inside.isNull() & carried.isNull(), F.lit(None)).otherwise(
                F.coalesce(inside, F.lit(0)) + F.coalesce(carried, F.lit(0))
            ),
        )
    helpers = [c for c in out.columns if c.startswith(("_in_", "_carry_"))] + ["_b", "_rn"]
    return out.drop(*helpers)
