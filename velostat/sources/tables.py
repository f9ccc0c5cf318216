"""Reading the landed trip tables.

The tables are Parquet, one per name, under a data folder.  Reads declare the
columns they use, so Spark prunes the rest at the scan and pushes the
monthly-file filter down to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from velostat.functions.names import is_monthly_file, period_of_monthly_file

# The 15 trip fields in file order: (column name, header text, Spark type).
TRIP_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("tripduration", "tripduration", T.IntegerType()),
    ("starttime", "starttime", T.TimestampNTZType()),
    ("stoptime", "stoptime", T.TimestampNTZType()),
    ("start_station_id", "start station id", T.IntegerType()),
    ("start_station_name", "start station name", T.StringType()),
    ("start_station_latitude", "start station latitude", T.DoubleType()),
    ("start_station_longitude", "start station longitude", T.DoubleType()),
    ("end_station_id", "end station id", T.IntegerType()),
    ("end_station_name", "end station name", T.StringType()),
    ("end_station_latitude", "end station latitude", T.DoubleType()),
    ("end_station_longitude", "end station longitude", T.DoubleType()),
    ("bikeid", "bikeid", T.IntegerType()),
    ("usertype", "usertype", T.StringType()),
    ("birth_year", "birth year", T.StringType()),
    ("gender", "gender", T.IntegerType()),
]
TRIP_COLUMNS = [name for name, _, _ in TRIP_FIELDS]
TRIP_HEADER = ",".join(header for _, header, _ in TRIP_FIELDS)

TRIP_ROWS_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType(), False), T.StructField("line_no", T.LongType(), False)]
    + [T.StructField(name, dtype) for name, _, dtype in TRIP_FIELDS]
)


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named Parquet table under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of ``trip_rows`` under the declared schema."""
    return spark.read.schema(TRIP_ROWS_SCHEMA).parquet(table_path(data_dir, "trip_rows"))


def monthly_rows(trips: DataFrame, name_col: str = "source_file") -> DataFrame:
    """Rows of monthly trip files only, with their ``period`` column appended.

    Rows of other files (station lists, year-only names, upper-case names) are
    left out; repeated rows are kept.
    """
    kept = trips.where(is_monthly_file(name_col))
    rest = [c for c in kept.columns if c not in (name_col, "line_no")]
    return kept.select(name_col, "line_no", period_of_monthly_file(name_col).alias("period"), *rest)


def read_monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trip_rows`` restricted to monthly files, with ``period``."""
    return monthly_rows(read_trip_rows(spark, data_dir))
