"""Jobs over lines typed at a console producer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.operators import console_lines as C
from tickstream.plans.tables import typed_lines


def typed_line_classify(spark: SparkSession, folder: str) -> DataFrame:
    return C.typed_line_classify(typed_lines(spark, folder))


def typed_session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return C.typed_session_summary(typed_lines(spark, folder))
