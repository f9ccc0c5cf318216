"""The enriched trip folder: headed CSV, one ``period=YYYYMM`` folder per month.

Files hold the 13 published columns in catalog order, followed by the
``source_file`` and ``line_no`` of the source line, so the catalog table can
bind columns by position while every stored row stays traceable.

Writes replace only the periods present in the data (dynamic partition
overwrite): other months' files are not touched, a rerun with the same input
leaves the same content, and an interrupted write leaves only hidden staging
files behind.  Rows are rebalanced by period first: small months end in one file
each, a large month is split over many tasks, and ``maxRecordsPerFile`` bounds
file sizes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostat.operators.enrich import PUBLISHED_COLUMNS

LINEAGE_COLUMNS = ["source_file", "line_no"]
STORED_COLUMNS = PUBLISHED_COLUMNS + LINEAGE_COLUMNS
MAX_RECORDS_PER_FILE = 2_000_000

# CSV options shared by writer and reader: doubled quotes, and white space kept as stored.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# The same for tables of trips and reports, in which empty text and NULL differ.
TABLE_OPTIONS = CSV_OPTIONS | {"nullValue": r"\N"}

# A record stays on one line: the characters that would end it, and the backslash itself, are written as two.
_ESCAPES = [("\\", r"\s"), ("\n", r"\n"), ("\r", r"\r")]


def one_line_texts(rows: DataFrame) -> DataFrame:
    """Text columns with line breaks and backslashes escaped, as they are stored."""
    return _text_columns(rows, [(F.lit(a), F.lit(b)) for a, b in _ESCAPES])


def original_texts(stored: DataFrame) -> DataFrame:
    """The inverse of ``one_line_texts``."""
    return _text_columns(stored, [(F.lit(b), F.lit(a)) for a, b in reversed(_ESCAPES)])


def _text_columns(rows: DataFrame, changes: list) -> DataFrame:
    texts = {}
    for name in [f.name for f in rows.schema if isinstance(f.dataType, T.StringType)]:
        texts[name] = F.col(name)
        for old, new in changes:
            texts[name] = F.replace(texts[name], old, new)
    return rows.withColumns(texts)


_TYPES = {
    "tripduration": T.IntegerType(),
    "start_station_id": T.IntegerType(),
    "start_station_name": T.StringType(),
    "end_station_id": T.IntegerType(),
    "end_station_name": T.StringType(),
    "bikeid": T.IntegerType(),
    "gender": T.IntegerType(),
    "tripdistance": T.DoubleType(),
    "age": T.IntegerType(),
    "timeslot_1": T.IntegerType(),
    "timeslot_2": T.IntegerType(),
    "timeslot_3": T.IntegerType(),
    "timeslot_4": T.IntegerType(),
    "source_file": T.StringType(),
    "line_no": T.LongType(),
}

STORED_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES[c]) for c in STORED_COLUMNS] + [T.StructField("period", T.StringType())]
)


class FilledByStream(ValueError):
    """Raised before a batch job writes to a folder that belongs to a stream."""


def refuse_stream_folder(spark: SparkSession, root: str) -> None:
    """Fail if a stream has written to ``root``: readers follow its log of files, and would miss or seek replaced ones."""
    try:
        spark.read.text(f"{root}/_spark_metadata")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return
    raise FilledByStream(f"{root} is filled by a stream; write months to another folder")


def write_enriched_csv(published: DataFrame, root: str, replace_all: bool = False) -> None:
    """Write published trips under ``root``, replacing only the periods they contain, or all with ``replace_all``.

    A folder that a stream fills is refused.
    """
    refuse_stream_folder(published.sparkSession, root)
    (
        one_line_texts(published.select(*STORED_COLUMNS, "period"))
        .hint("rebalance", "period")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .options(**TABLE_OPTIONS)
        .partitionBy("period")
        .csv(root)
    )


def read_enriched_csv(spark: SparkSession, root: str) -> DataFrame:
    """All stored rows with declared types; the header must match the declared names."""
    return original_texts(
        spark.read.schema(STORED_SCHEMA)
        .options(**TABLE_OPTIONS)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(root)
    )


def scan_enriched_csv(spark: SparkSession, root: str, periods: list[str] | None = None) -> DataFrame:
    """Stored rows of the listed periods (all when None): ``period`` and the 13 published columns.

    The period filter prunes partitions, so unlisted months are never read.
    """
    stored = read_enriched_csv(spark, root)
    if periods is not None:
        stored = stored.where(F.col("period").isin(list(periods)))
    return stored.select("period", *PUBLISHED_COLUMNS)


def stored_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored per period."""
    return read_enriched_csv(spark, root).groupBy("period").agg(F.count(F.lit(1)).alias("trips"))
