"""Inferring one table from many JSON snapshots: every field seen, each with one type."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.payload import json_profile, utf8_text

def snapshot_objects(bodies: DataFrame, body_col: str = "value") -> DataFrame:
    """Object elements of bodies that are valid JSON arrays, as variants in column ``e``."""
    checked = bodies.withColumn("_type", json_profile(F.col(body_col))["json_type"]).where(F.col("_type") == "array")
    parsed = checked.select(F.from_json(utf8_text(body_col), "variant").alias("v"))
    elements = parsed.select(F.explode(F.try_variant_get("v", "$", "array<variant>")).alias("e"))
    return elements.where(F.schema_of_variant("e").startswith("OBJECT"))


def _value_class(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    as_long = F.try_variant_get(v, "$", "bigint")
    integral = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | (
        kind.startswith("DECIMAL") & kind.endswith(",0)") & as_long.isNotNull()
    )
    return (
        F.when(kind == "VOID", F.lit("null"))
        .when(integral, F.lit("integer"))
        .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), F.lit("number"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("string"))
    )


def infer_fields(objects: DataFrame) -> DataFrame:
    """One row per key: presence, null count, the type of its non-null values, and that type in full as DDL.

    A struct has every field seen in it, an array one type for all elements.  Inside them,
    values of different types become text, too.
    """
    fields = objects.select(F.explode(F.try_variant_get("e", "$", "map<string,variant>")).alias("field", "v"))
    classed = fields.select("field", "v", _value_class(F.col("v")).alias("c"))
    per = classed.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.count(F.when(F.col("c") == "null", True)).alias("n_null"),
        F.count(F.when(F.col("c") == "integer", True)).alias("_int"),
        F.count(F.when(F.col("c") == "number", True)).alias("_num"),
        F.count(F.when(F.col("c") == "boolean", True)).alias("_bool"),
        F.count(F.when(F.col("c") == "object", True)).alias("_obj"),
        F.count(F.when(F.col("c") == "array", True)).alias("_arr"),
        F.schema_of_variant_agg("v").alias("_nested"),
    )
    non_null = F.col("n_present") - F.col("n_null")
    kind = (
        F.when(non_null == 0, F.lit("string"))
        .when(F.col("_int") == non_null, F.lit("bigint"))
        .when(F.col("_int") + F.col("_num") == non_null, F.lit("double"))
        .when(F.col("_bool") == non_null, F.lit("boolean"))
        .when(F.col("_obj") == non_null, F.lit("struct"))
        .when(F.col("_arr") == non_null, F.lit("array"))
        .otherwise(F.lit("string"))
    )
    per = per.withColumn("type", kind)
    ddl = F.when(F.col("type").isin("struct", "array"), _as_ddl(F.col("_nested"))).otherwise(F.col("type"))
    return per.select("field", "type", "n_present", "n_null", ddl.alias("ddl"))


def _as_ddl(nested: Column) -> Column:
    """DDL of a variant's type: whole numbers are bigint, others double, and what has no single type is text."""
    for kind, ddl in (
        (r"OBJECT<", "STRUCT<"),
        (r"(VOID|VARIANT)\b", "STRING"),
        (r"DECIMAL\((\d|1[0-8]),0\)", "BIGINT"),
        (r"DECIMAL\(\d+,\d+\)", "DOUBLE"),
    ):
        # A type follows the start, a field's name or an opening bracket.
        nested = F.regexp_replace(nested, rf"(^|: |<){kind}", f"$1{ddl}")
    return nested


def object_texts(bodies: DataFrame, folder: str, body_col: str = "value") -> DataFrame:
    """The object elements of bodies that are JSON arrays, as a map ``r`` from each key to its value's exact text.

    Only Spark's reader of JSON files keeps numbers as they are written, ``10.50`` for one,
    so bodies and then objects are laid down in ``folder``, one to a line.
    """
    spark = bodies.sparkSession
    # Between a value's parts a line break is as good as a space, and inside strings JSON has none.
    line = F.translate(utf8_text(body_col), "\n\r", "  ")
    elements = F.try_variant_get(F.from_json(utf8_text(body_col), "variant"), "$", "array<variant>")
    # A text element may look like an object, so the parsed elements tell which are.
    is_object = F.to_json(F.transform(elements, lambda e: F.schema_of_variant(e).startswith("OBJECT")))
    arrays = bodies.where(json_profile(F.col(body_col))["json_type"] == "array")
    arrays.select(F.concat(F.lit('{"is_object":'), is_object, F.lit(',"r":'), line, F.lit("}"))).write.text(f"{folder}/bodies")
    read = spark.read.schema("is_object array<boolean>, r array<string>").json(f"{folder}/bodies")
    objects = read.select(F.explode(F.arrays_zip("is_object", "r")).alias("e")).where("e.is_object")
    objects.select(F.concat(F.lit('{"r":'), F.col("e.r"), F.lit("}"))).write.text(f"{folder}/objects")
    return spark.read.schema("r map<string,string>").json(f"{folder}/objects")


def inferred_table(objects: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """The objects (``object_texts``) as rows of one table with a column per inferred field.

    ``fields`` has the names and DDL types from ``infer_fields``; numbers in text columns
    keep their JSON text.  Keys that differ only in case (``Symbol`` and ``symbol``) are
    distinct fields; as column names are compared without case, later ones get a
    ``__<n>`` suffix.  Of repeated keys the last counts.
    """
    cols = []
    seen: dict[str, int] = {}
    for name, ddl in fields:
        n = seen[name.lower()] = seen.get(name.lower(), 0) + 1
        text = F.try_element_at(F.filter(F.map_entries("r"), lambda e: e["key"] == name), F.lit(-1))["value"]
        typed = F.from_json(text, ddl) if ddl.startswith(("STRUCT", "ARRAY")) else text.cast(ddl)
        cols.append(typed.alias(name if n == 1 else f"{name}__{n}"))
    return objects.select(*cols)
