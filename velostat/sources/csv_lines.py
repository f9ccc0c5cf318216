"""Monthly trip CSV text lines to typed trip rows, with bad lines set aside.

Each line is judged on its own text, so the parse is a pure projection: it
runs inside the scan's stage, needs no shuffle and gives the same answer
however lines are batched or partitioned (which the streaming ingest relies
on).  Splitting, unquoting and typing are Spark expressions, not Python.

Rules: strip one trailing carriage return; split on commas, where a field that
starts with a double quote runs to its closing quote and ``""`` inside it
stands for one quote.  Empty lines and header lines are skipped.  A line with
exactly 15 fields becomes a trip row; any other line is quarantined with its
field count (NULL when a quoted field is never closed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostat.functions.names import is_monthly_file, period_of_monthly_file
from velostat.sources.tables import TRIP_FIELDS, TRIP_HEADER

FIELD_COUNT = len(TRIP_FIELDS)
NULL_TOKEN = "null"

# One field: a quoted run (with "" escapes, plus anything up to the next comma)
# or an unquoted run; it begins at the line start or right after a comma.
FIELD_PATTERN = r'(?:^|(?<=,))(?:"(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
# Complete fields followed by a field that opens a quote and never closes it.
UNCLOSED_PATTERN = r'^(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^,"][^,]*+|),)*+"(?:[^"]++|"")*+\z'
# A quoted field: its body and whatever follows the closing quote.
QUOTED_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"(.*)\z'

# Number literals: optional sign, digits (with a fraction and exponent for doubles), edge spaces allowed.
INTEGER_LITERAL = r"^\s*[+-]?[0-9]+\s*\z"
DOUBLE_LITERAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
US_TIMESTAMP = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def field_texts(text: Column) -> Column:
    """The raw (still quoted) fields of a line as an array of strings."""
    return F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 0)


def unquote(field: Column) -> Column:
    """A field's text without its enclosing quotes, doubled quotes made single."""
    body = F.regexp_extract(field, QUOTED_PATTERN, 1)
    tail = F.regexp_extract(field, QUOTED_PATTERN, 2)
    return F.when(field.rlike(QUOTED_PATTERN), F.concat(F.replace(body, F.lit('""'), F.lit('"')), tail)).otherwise(
        field
    )


def _timestamp(text: Column) -> Column:
    microseconds = F.regexp_replace(text, r"(\.[0-9]{6})[0-9]+\z", "$1")
    iso = F.when(text.rlike(ISO_TIMESTAMP), microseconds.try_cast("timestamp_ntz"))
    parts = [F.regexp_extract(text, US_TIMESTAMP, i) for i in range(1, 6)]
    us_text = F.concat(
        parts[2], F.lit("-"), F.lpad(parts[0], 2, "0"), F.lit("-"), F.lpad(parts[1], 2, "0"), F.lit(" "),
        F.lpad(parts[3], 2, "0"), F.lit(":"), parts[4], F.lit(":00"),
    )
    us = F.when(text.rlike(US_TIMESTAMP), us_text.try_cast("timestamp_ntz"))
    return F.coalesce(iso, us)


def typed_field(text: Column, dtype: T.DataType) -> Column:
    """A field's text under its declared type; empty text and the null token are NULL."""
    value = F.when((text != "") & (text != NULL_TOKEN), text)
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, T.TimestampNTZType):
        return _timestamp(value)
    literal = DOUBLE_LITERAL if isinstance(dtype, (T.DoubleType, T.FloatType)) else INTEGER_LITERAL
    return F.when(value.rlike(literal), value.try_cast(dtype))


def classify_lines(lines: DataFrame, name_col: str = "file_name", text_col: str = "line") -> DataFrame:
    """Lines of monthly files with ``period``, ``kind`` (empty/header/trip/bad), ``n_fields`` and ``fields``."""
    monthly = lines.where(is_monthly_file(name_col))
    text = strip_carriage_return(F.col(text_col))
    staged = monthly.withColumns({"_text": text}).withColumn("_raw", field_texts(F.col("_text")))
    n_fields = F.when(~F.col("_text").rlike(UNCLOSED_PATTERN), F.size("_raw").cast("int"))
    kind = (
        F.when(F.col("_text") == "", "empty")
        .when(F.col("_text") == TRIP_HEADER, "header")
        .when(n_fields == FIELD_COUNT, "trip")
        .otherwise("bad")
    )
    return staged.withColumns(
        {
            "period": period_of_monthly_file(name_col),
            "n_fields": n_fields,
            "kind": kind,
        }
    )


def of_kind(classified: DataFrame, *kinds: str) -> DataFrame:
    """The classified lines of some kinds.

    Selected by exploding a zero-or-one element array rather than by a filter:
    a filter would be pushed below the projection that splits each line and
    repeat the split there, while this keeps one split per line.
    """
    picked = F.filter(F.array(F.col("kind")), lambda k: k.isin(*kinds))
    return classified.select("*", F.explode(picked).alias("_picked")).drop("_picked")


def trip_rows_from_lines(classified: DataFrame, keys: list[str]) -> DataFrame:
    """Typed trip rows of the lines classified as trips; ``keys`` identify the line."""
    trips = of_kind(classified, "trip").withColumn("_fields", F.transform(F.col("_raw"), unquote))
    return trips.select(*keys, "period", *typed_fields())


def typed_fields() -> list[Column]:
    """The trip columns from the unquoted ``_fields`` of a line."""
    return [typed_field(F.get(F.col("_fields"), i), dtype).alias(name) for i, (name, _, dtype) in enumerate(TRIP_FIELDS)]


def bad_lines(classified: DataFrame, keys: list[str], text_col: str = "line") -> DataFrame:
    """Lines that are neither empty nor a header and do not hold exactly 15 fields."""
    return of_kind(classified, "bad").select(*keys, "n_fields", text_col)


def parse_once(lines: DataFrame, path: str, quarantine: str) -> DataFrame:
    """Typed trip rows of ``lines``, with the bad lines written to ``quarantine`` as Parquet.

    The lines are parsed once: trips and bad lines go to ``path`` together, and
    both results are read from there.
    """
    kept = of_kind(classify_lines(lines), "trip", "bad")
    is_trip = F.col("kind") == "trip"
    fields = kept.withColumn("_fields", F.when(is_trip, F.transform(F.col("_raw"), unquote)))
    bad = [F.when(~is_trip, F.col(c)).alias(c) for c in ("n_fields", "line")]
    parsed = fields.select("file_name", "line_no", "period", *typed_fields(), *bad, "kind")
    parsed.write.mode("overwrite").partitionBy("kind").parquet(path)
    stored = lines.sparkSession.read.schema(parsed.schema).parquet(path)
    stored.where("kind = 'bad'").select("file_name", "line_no", "n_fields", "line").write.mode("overwrite").parquet(quarantine)
    return stored.where("kind = 'trip'").drop("n_fields", "line", "kind")


def scan_raw_csv(lines: DataFrame) -> DataFrame:
    """Typed trip rows from ``trip_lines`` (file_name, line_no, line)."""
    return trip_rows_from_lines(classify_lines(lines), ["file_name", "line_no"])


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Monthly-file lines that cannot be split into the 15 trip fields, text unchanged."""
    return bad_lines(classify_lines(lines), ["file_name", "line_no"])
