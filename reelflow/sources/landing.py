"""JSON Lines landing: write fetched bodies, classify landed lines, read records.

Landing is a plain folder of UTF-8 text part files, one JSON record per line,
written by the executors in parallel.  Reading it back applies the fixed
record schema (no inference) in permissive mode.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.functions.shipping import ship_by_value
from reelflow.schema import LANDED_RECORD, MOVIE_RECORD


def write_jsonl(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row into the new folder ``path`` (UTF-8 part
    files).  Lines are written as given (non-ASCII stays unescaped)."""
    lines.select(F.col(column).alias("value")).write.text(path)


def land_bodies(outcomes: DataFrame, path: str) -> None:
    """Land the bodies of successful fetches as JSON Lines at ``path``."""
    write_jsonl(outcomes.filter(F.col("ok")).select(F.col("body").alias("line")), path)


def read_landed_lines(spark: SparkSession, path: str, outcomes: DataFrame) -> DataFrame:
    """The landed folder as ``(movie_id, line)``.

    A body need not name its own id, so the key comes from the recorded
    ``outcomes`` the folder was written from.  Lines are found by a 128-bit hash
    of the body, so the outcomes' own bodies stay where they are; keys with
    equal bodies share one of the equal lines.
    """
    mark = lambda body: F.struct(F.xxhash64(body), F.xxhash64(F.lit(1), body)).alias("mark")
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.groupBy(mark("value")).agg(F.any_value("value").alias("line"))
    return outcomes.filter("ok").select("movie_id", mark("body")).join(lines, "mark").select("movie_id", "line")


def record_of(text: Column, schema: T.StructType) -> Column:
    """A line's record; mistyped fields become NULL, unknown keys are ignored."""
    return F.from_json(text, schema, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"})


def parse_records(lines: DataFrame, column: str = "line", with_fetched_at: bool = True) -> DataFrame:
    """Typed records from JSON text with the fixed record schema.

    Permissive: a mistyped field becomes NULL, a broken line an all-NULL
    row; unknown keys are ignored.  Blank lines should be removed first
    (``classify_lines`` marks them).
    """
    schema = LANDED_RECORD if with_fetched_at else MOVIE_RECORD
    return lines.select(record_of(F.col(column), schema).alias("r")).select("r.*")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Scan a JSON Lines folder against the landed record schema."""
    return spark.read.schema(LANDED_RECORD).option("mode", "PERMISSIVE").json(path)


# --------------------------------------------------------------------------
# Line classification
# --------------------------------------------------------------------------

VERDICTS = ("blank", "malformed", "error_reply", "bad_type", "no_id", "ok")


def _fits(value: object, dtype: T.DataType) -> bool:
    """Does a parsed JSON value have the JSON type ``dtype`` expects?"""
    if value is None:
        return True
    if isinstance(dtype, T.StructType):
        return isinstance(value, dict) and all(
            _fits(value[f.name], f.dataType) for f in dtype.fields if f.name in value)
    if isinstance(dtype, T.ArrayType):
        return isinstance(value, list) and all(_fits(v, dtype.elementType) for v in value)
    if isinstance(dtype, T.StringType):
        return isinstance(value, str)
    if isinstance(dtype, T.BooleanType):
        return isinstance(value, bool)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return isinstance(value, int) and not isinstance(value, bool)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    return True


def classify_line(line: str | None, schema: T.StructType = MOVIE_RECORD) -> str:
    """Verdict of one landed line; the first matching rule wins.

    ``blank``: empty or white space; ``malformed``: not one JSON object;
    ``error_reply``: has ``status_code`` but no ``id``; ``bad_type``: some
    value anywhere in the record schema has the wrong JSON type (null always
    fits; integers and NaN fit doubles); ``no_id``: ``id`` missing or null;
    otherwise ``ok``.  Keys outside the schema are ignored.
    """
    text = (line or "").strip()
    if not text:
        return "blank"
    try:
        obj = json.loads(text)
    except (ValueError, RecursionError):
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    if "status_code" in obj and "id" not in obj:
        return "error_reply"
    if not _fits(obj, schema):
        return "bad_type"
    if obj.get("id") is None:
        return "no_id"
    return "ok"


def classify_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add ``verdict`` to every row.

    Strict JSON type checking at any depth has no Spark built-in (the JSON
    reader silently turns numbers into text for string fields), so a small
    vectorised Python function classifies each Arrow batch on the executors.
    """
    @F.pandas_udf("string")
    def verdict(s: pd.Series) -> pd.Series:
        return s.map(classify_line)

    return lines.withColumn("verdict", verdict(F.col(column)))


# Functions of this module run inside Python workers; ship them with the task
# so executors need not have the package installed.
ship_by_value(__name__)
