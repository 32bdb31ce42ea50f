"""Payload text and JSON profiling, with Spark's own functions only.

``utf8_text`` is the decoding every job shares: bytes are read as UTF-8 and each
invalid byte sequence becomes U+FFFD.

``json_profile`` answers a stricter question than Spark's lenient JSON reader:
is the payload exactly one standard JSON value, surrounded only by white space?
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickstream.session import allow_duplicate_json_keys

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}


def utf8_text(col) -> Column:
    """Bytes (or a string) read as UTF-8, invalid sequences replaced by U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def json_profile(col) -> Column:
    """Struct (valid, json_type, n_elements) of a binary or string payload column.

    Bare NaN, Infinity and -Infinity count as numbers and keys may repeat.  A null
    payload has no profile; invalid UTF-8 is not valid.  Spark's reader ignores what
    follows the first value, so the payload is read inside an array and inside an
    object: only a single value leaves both with exactly one entry.
    """
    allow_duplicate_json_keys(SparkSession.active())
    c = F.col(col) if isinstance(col, str) else col
    text = F.when(F.is_valid_utf8(c.cast("string")), c.cast("string"))
    in_array = F.try_variant_get(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "variant", _STRICT), "$", "array<variant>")
    in_object = F.try_variant_get(F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "variant", _STRICT), "$", "map<string,variant>")
    value = F.when((F.size(in_array) == 1) & (F.size(in_object) == 1), F.get(in_array, F.lit(0)))
    kind = F.schema_of_variant(value)
    json_type = (
        F.when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null")
        .when(kind.isNotNull(), "number")
    )
    n_elements = F.when(kind.startswith("ARRAY"), F.size(F.try_variant_get(value, "$", "array<variant>")))
    return F.struct(F.when(c.isNotNull(), kind.isNotNull()).alias("valid"), json_type.alias("json_type"), n_elements.alias("n_elements"))
