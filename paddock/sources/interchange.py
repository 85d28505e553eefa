"""Interchange CSV: header CSV in each table's published column order.

Durations are written as duration text, booleans as `True`/`False`, string
lists as bracketed text and nulls as empty fields; reading applies the
declared schema and parses those texts back.  Each table is a directory of
part files written by the executors in parallel (one `<table>.csv` folder per
table), replaced as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.durations import duration_text_interval, format_duration_micros, interval_micros
from paddock.functions.lists import format_list_text, parse_list_text

CSV_OPTIONS = {"header": "true", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
               "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8"}

# A quoted empty field ("") is an empty string and an unquoted one is null.  The
# reader marks quoted empties with this text so they do not collapse into null.
EMPTY_MARK = "\u0001"


def _to_text(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    dt = field.dataType
    if isinstance(dt, T.DayTimeIntervalType):
        out = format_duration_micros(c)
    elif isinstance(dt, T.BooleanType):
        out = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    elif isinstance(dt, T.ArrayType):
        out = format_list_text(c)
    elif isinstance(dt, T.TimestampType):
        out = F.date_format(c, CSV_OPTIONS["timestampFormat"])
    else:
        out = c.cast("string")
    return out.alias(field.name)


def to_interchange(df: DataFrame) -> DataFrame:
    """All columns rendered as interchange text, in the frame's column order.

    Durations are first reduced to whole microseconds in their own projection,
    which keeps each generated expression small enough to be compiled.
    """
    fields = df.schema.fields
    micros = df.select(*[interval_micros(F.col(f"`{f.name}`")).alias(f.name)
                         if isinstance(f.dataType, T.DayTimeIntervalType) else F.col(f"`{f.name}`")
                         for f in fields])
    return micros.select(*[_to_text(f) for f in fields])


def _from_text(field: T.StructField, strict: bool) -> Column:
    c = F.col(f"`{field.name}`")
    dt = field.dataType
    if isinstance(dt, T.DayTimeIntervalType):
        out = duration_text_interval(c)
    elif isinstance(dt, T.BooleanType):
        out = F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False))
    elif isinstance(dt, T.ArrayType):
        out = parse_list_text(c)
    elif isinstance(dt, T.TimestampType):
        out = F.to_timestamp(c, CSV_OPTIONS["timestampFormat"]) if strict else F.try_to_timestamp(
            c, F.lit(CSV_OPTIONS["timestampFormat"]))
    elif isinstance(dt, T.StringType):
        out = F.when(c == F.lit(EMPTY_MARK), F.lit("")).otherwise(c)
    else:
        out = c.cast(dt) if strict else c.try_cast(dt)
    if strict and isinstance(dt, (T.DayTimeIntervalType, T.BooleanType, T.ArrayType)):
        bad = F.raise_error(F.concat(F.lit(f"{field.name} has malformed text: "), c))
        out = F.when(c.isNotNull() & out.isNull(), bad).otherwise(out)
    return out.alias(field.name)


def text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def read_interchange(spark: SparkSession, path: str, schema: T.StructType, strict: bool = False) -> DataFrame:
    """Read an interchange CSV table and type it with `schema`.

    With `strict`, a value that does not parse as its declared type fails the
    read (ANSI cast) instead of becoming null, and a row with the wrong number
    of fields fails too.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("emptyValue", EMPTY_MARK).schema(text_schema(schema))
    if strict:
        reader = reader.option("mode", "FAILFAST")
    return reader.csv(path).select(*[_from_text(f, strict) for f in schema.fields])


def write_interchange(df: DataFrame, path: str) -> None:
    """Write `df` as header CSV at `path`, replacing what was there."""
    to_interchange(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
