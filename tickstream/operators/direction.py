"""Predicting the sign of a symbol's next hourly return with Spark ML.

Features per symbol and hour: the symbol's last three hourly log returns and
the mean return of all other symbols in the same hour (its market peers).
The label is whether the next consecutive hour's return is positive.  A
logistic regression is fitted on hours before the split and scored after it.
A symbol's hourly series has at most 24 rows a day whatever the data volume,
so the per-symbol windows here stay small.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR_US = 3_600_000_000
FEATURES = ["ret", "ret_1", "ret_2", "peer_ret"]


def direction_features(returns: DataFrame) -> DataFrame:
    """(symbol, hour, features..., label) from (symbol, hour, ret) hourly returns."""
    w = Window.partitionBy("symbol").orderBy("hour")
    t = F.unix_micros("hour")
    x = returns.select(
        "symbol", "hour", "ret",
        F.lag("ret", 1).over(w).alias("ret_1"), F.lag(t, 1).over(w).alias("t_1"),
        F.lag("ret", 2).over(w).alias("ret_2"), F.lag(t, 2).over(w).alias("t_2"),
        F.lead("ret", 1).over(w).alias("next_ret"), F.lead(t, 1).over(w).alias("t_next"),
    )
    market = returns.groupBy("hour").agg(F.sum("ret").alias("_s"), F.count(F.lit(1)).alias("_n"))
    x = x.join(market, "hour")
    peer = F.when(F.col("_n") > 1, (F.col("_s") - F.col("ret")) / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    x = x.withColumn("peer_ret", peer)
    contiguous = (
        (t - F.col("t_1") == _HOUR_US) & (F.col("t_1") - F.col("t_2") == _HOUR_US) & (F.col("t_next") - t == _HOUR_US)
    )
    return x.where(contiguous).select(
        "symbol", "hour", *FEATURES, (F.col("next_ret") > 0).cast("double").alias("label")
    )


def price_direction_model(
    returns: DataFrame, split_at: str = "2026-03-12T00:00:00Z", reg: float = 0.01
) -> tuple[DataFrame, DataFrame]:
    """(held-out predictions, evaluation) of a logistic model of next-hour direction."""
    data = direction_features(returns)
    cut = F.to_timestamp(F.lit(split_at))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    # Fitting iterates over the training set, so it is cached once rather than re-decoded per pass.
    # The label of an hour comes from the next one, which must lie before the cut too.
    train = assembler.transform(data.where(F.expr("hour + interval 1 hour") < cut)).persist()
    test = assembler.transform(data.where(F.col("hour") >= cut))
    if train.isEmpty():
        # Too little history for any training example: predict even odds.
        scored = test.withColumn("p_up", F.lit(0.5))
    else:
        model = LogisticRegression(regParam=reg, maxIter=50).fit(train)
        train.unpersist()
        scored = model.transform(test).withColumn("p_up", vector_to_array("probability")[1])
    predictions = scored.select(
        "symbol", "hour", "p_up",
        (F.col("p_up") >= 0.5).alias("predicted_up"), (F.col("label") == 1).alias("actual_up"),
    )
    base_up = train.agg(F.avg("label")).first()[0] or 0.0
    majority = base_up >= 0.5
    evaluation = predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("predicted_up") == F.col("actual_up")).cast("double")).alias("accuracy"),
        F.avg((F.col("actual_up") == F.lit(majority)).cast("double")).alias("majority_accuracy"),
    )
    return predictions, evaluation
