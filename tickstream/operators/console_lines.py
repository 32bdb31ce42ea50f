"""Lines typed at a console producer: what they hold before they are published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.payload import json_profile
from tickstream.operators.decode import parse_records
from tickstream.operators.ordered import ordered_scan

_EDGE = r"^[ \t\r\n]+|[ \t\r\n]+$"
_WHITE = r"(?U)^\s+|\s+$"


def typed_line_classify(lines: DataFrame) -> DataFrame:
    """Kind of each line (blank, array, object, scalar, text) after trimming its edges."""
    t = lines.withColumn("_t", F.regexp_replace("line", _EDGE, ""))
    t = t.withColumn("_p", json_profile(F.col("_t")))
    kind = (
        F.when(F.length("_t") == 0, F.lit("blank"))
        .when(F.col("_p.valid") & F.col("_p.json_type").isin("array", "object"), F.col("_p.json_type"))
        .when(F.col("_p.valid"), F.lit("scalar"))
        .otherwise(F.lit("text"))
    )
    return t.select(
        "line_id",
        "session_id",
        kind.alias("kind"),
        F.when(kind == "array", F.col("_p.n_elements")).cast("int").alias("n_elements"),
        (F.col("_t") != F.col("line")).alias("padded"),
    )


def typed_session_summary(lines: DataFrame) -> DataFrame:
    """Per console session: lines, lines that decode into quotes, blanks, time span, repeats."""
    yields = F.coalesce(F.size(parse_records(F.make_valid_utf8(F.col("line")))), F.lit(0)) > 0
    t = lines.select(
        "session_id", "line_no", "line_id", "typed_at", "line",
        yields.alias("_quotes"),
        (F.length(F.regexp_replace("line", _WHITE, "")) == 0).alias("_blank"),
    )
    # A repeat equals the line just before it in line_no order within the session.
    scanned = ordered_scan(t, ["session_id"], ["line_no", "line_id"], previous=["line"])
    repeat = F.col("prev_line").isNotNull() & (F.col("line") == F.col("prev_line"))
    return scanned.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("_quotes"), True)).alias("n_quote_lines"),
        F.count(F.when(F.col("_blank"), True)).alias("n_blank"),
        F.min("typed_at").alias("first_at"),
        F.max("typed_at").alias("last_at"),
        F.count(F.when(repeat, True)).alias("n_repeats"),
    )
