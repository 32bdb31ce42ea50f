"""Poller jobs over landed poll responses and the endpoint registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators import polling as P
from tickstream.operators import sketches as S
from tickstream.plans.tables import endpoints, poll_responses
from tickstream.session import run_folder


def endpoint_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    return P.endpoint_health_daily(poll_responses(spark, folder))


def quota_usage_audit(spark: SparkSession, folder: str) -> DataFrame:
    return P.quota_usage_audit(poll_responses(spark, folder), endpoints(spark, folder))


def poll_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.poll_latency_percentiles(poll_responses(spark, folder), endpoints(spark, folder))


def poll_latency_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return S.latency_quantiles_approx(P.distinct_responses(poll_responses(spark, folder)))


def poll_gap_detection(spark: SparkSession, folder: str) -> DataFrame:
    return P.poll_gap_detection(poll_responses(spark, folder))


def unchanged_poll_bodies(spark: SparkSession, folder: str) -> DataFrame:
    return P.unchanged_poll_bodies(poll_responses(spark, folder))


def poll_response_validation(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Classifies every response; writes the non-publishable ones to a quarantine table."""
    checked = P.poll_response_validation(poll_responses(spark, folder))
    path = quarantine_path or run_folder(spark, "poll_quarantine")
    checked.where(~F.col("publishable")).write.mode("append").parquet(path)
    return checked


def endpoint_registry_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return P.endpoint_registry_dedupe(endpoints(spark, folder))


def poll_failure_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out failure probabilities per fetch from the smoothed-rate model."""
    scored, _ = P.poll_failure_model(poll_responses(spark, folder), endpoints(spark, folder))
    return scored


def poll_failure_model_eval(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out mean log loss of the failure model next to the constant-rate baseline."""
    _, report = P.poll_failure_model(poll_responses(spark, folder), endpoints(spark, folder))
    return report


def snapshot_table_infer(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Infers one table from all successful snapshot bodies, writes it, and returns its schema."""
    from tickstream.operators import infer as I
    from tickstream.session import allow_duplicate_json_keys

    allow_duplicate_json_keys(spark)
    run = run_folder(spark, "snapshot_table")
    bodies = P.distinct_responses(poll_responses(spark, folder)).where(F.col("status") == 200)
    I.infer_fields(I.snapshot_objects(bodies)).write.parquet(f"{run}/fields")
    report = spark.read.parquet(f"{run}/fields")
    # The report has one row per distinct key name, so the schema is small.
    fields = sorted(map(tuple, report.select("field", "ddl").collect()))
    path = table_path or f"{run}/table"
    I.inferred_table(I.object_texts(bodies, run), fields).write.mode("overwrite").parquet(path)
    return report.drop("ddl")
