"""The trip catalog table: an external, partitioned CSV table over the
enriched folder, with one partition per data month.

Partition values are (partition_year, partition_month, partition_day); a month
is registered with day 1.  Registration only adds specs that are missing -
an existing spec keeps its location even when it points elsewhere - so a
second run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostat.functions.names import period_month, period_year

PARTITION_COLUMNS = ["partition_year", "partition_month", "partition_day"]

# Column declarations of the catalog table: the 13 published columns, in file order, under their narrow
# catalog types.  The source-line columns that follow them in the files are not part of the table.
CATALOG_COLUMNS = [
    ("tripduration", "INT"),
    ("start_station_id", "INT"),
    ("start_station_name", "STRING"),
    ("end_station_id", "INT"),
    ("end_station_name", "STRING"),
    ("bikeid", "INT"),
    ("gender", "DECIMAL(1,0)"),
    ("tripdistance", "FLOAT"),
    ("age", "DECIMAL(2,0)"),
    ("timeslot_1", "DECIMAL(1,0)"),
    ("timeslot_2", "DECIMAL(1,0)"),
    ("timeslot_3", "DECIMAL(1,0)"),
    ("timeslot_4", "DECIMAL(1,0)"),
]


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_external_table(spark: SparkSession, table: str, location: str) -> None:
    """Declare the catalog table over ``location`` unless it already exists."""
    cols = ", ".join(f"{name} {dtype}" for name, dtype in CATALOG_COLUMNS)
    parts = ", ".join(f"{p} INT" for p in PARTITION_COLUMNS)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}, {parts}) USING csv "
        "OPTIONS (header 'true', quote '\"', escape '\"', ignoreLeadingWhiteSpace 'false', "
        "ignoreTrailingWhiteSpace 'false', nullValue '\\\\N') "
        f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION {_quote(location)}"
    )


def described_columns(spark: SparkSession, table: str) -> DataFrame:
    """One row per column of the table: position, name, type, whether it is a partition column, and its values."""
    trips = spark.table(table)
    columns = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.lit(name in PARTITION_COLUMNS).alias("is_partition"),
            F.count(name).alias("filled"),
        )
        for position, (name, dtype) in enumerate(trips.dtypes, 1)
    ]
    return trips.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def _spec(year: int, month: int, day: int) -> str:
    return f"partition_year={int(year)}, partition_month={int(month)}, partition_day={int(day)}"


def registered_specs(spark: SparkSession, table: str) -> DataFrame:
    """The table's partition specs as (partition_year, partition_month, partition_day)."""
    shown = spark.sql(f"SHOW PARTITIONS {table}")
    kv = F.split(F.col("partition"), "/")
    return shown.select(
        *[F.split(F.get(kv, i), "=").getItem(1).cast("int").alias(p) for i, p in enumerate(PARTITION_COLUMNS)]
    )


def partition_location(spark: SparkSession, table: str, year: int, month: int, day: int) -> str:
    """The folder the catalog holds for one partition spec."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table} PARTITION ({_spec(year, month, day)})").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    raise KeyError(f"no location for partition {year}-{month}-{day} of {table}")


def latest_registrations(registrations: DataFrame) -> DataFrame:
    """One row per spec: the registration with the latest ``registered_at``."""
    w = Window.partitionBy(*PARTITION_COLUMNS).orderBy(F.col("registered_at").desc(), F.col("location").desc())
    ranked = registrations.withColumn("_r", F.row_number().over(w))
    return ranked.where(F.col("_r") == 1).select(*PARTITION_COLUMNS, "location")


def wanted_month_specs(periods: DataFrame, folder: str) -> DataFrame:
    """The spec (year, month, 1) and enriched folder of each data month in ``periods``.

    Year and month are the numbers in the period, also where no such month exists.
    """
    return periods.select(
        period_year("period").alias("partition_year"),
        period_month("period").alias("partition_month"),
        F.lit(1).alias("partition_day"),
        F.concat(F.lit(folder.rstrip("/") + "/period="), F.col("period")).alias("location"),
    ).distinct()


def add_partitions(spark: SparkSession, table: str, specs: list[tuple[int, int, int, str]]) -> None:
    """Attach ``(year, month, day, location)`` specs in one statement; present specs are skipped."""
    if not specs:
        return
    clauses = " ".join(f"PARTITION ({_spec(y, m, d)}) LOCATION {_quote(loc)}" for y, m, d, loc in specs)
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {clauses}")


REGISTRY_SCHEMA = (
    "partition_year int, partition_month int, partition_day int, location string, added boolean"
)


def _relative(location: str, base: str) -> str:
    plain = location
    for prefix in ("file://", "file:"):
        if plain.startswith(prefix):
            plain = plain[len(prefix):]
            break
    root = base.rstrip("/")
    for prefix in ("file://", "file:"):
        if root.startswith(prefix):
            root = root[len(prefix):]
            break
    return plain[len(root) + 1:] if plain.startswith(root + "/") else location


def seed_registrations(spark: SparkSession, table: str, registrations: DataFrame, base: str) -> None:
    """Load earlier registrations (relative locations under ``base``) that the catalog lacks; none is re-pointed."""
    present = registered_specs(spark, table)
    missing = latest_registrations(registrations).join(present, PARTITION_COLUMNS, "left_anti")
    latest = [tuple(r) for r in missing.select(*PARTITION_COLUMNS, "location").collect()]
    add_partitions(spark, table, [(y, m, d, f"{base.rstrip('/')}/{loc}") for y, m, d, loc in latest])


def attach_missing_partitions(
    spark: SparkSession, table: str, wanted: DataFrame, base: str
) -> tuple[set[tuple[int, int, int]], dict[tuple[int, int, int], str]]:
    """Attach each wanted month spec the table lacks; returns (specs present before, specs added).

    ``wanted`` holds (partition_year, partition_month, partition_day, location)
    with locations relative to ``base``.  Existing specs are never re-pointed.
    Catalog metadata is bounded by the number of registered months, so it is
    handled on the driver as Spark's own DDL is; no trip data is involved.
    """
    present = {tuple(r) for r in registered_specs(spark, table).collect()}
    to_add: dict[tuple[int, int, int], str] = {}
    for y, m, d, loc in sorted(tuple(r) for r in wanted.select(*PARTITION_COLUMNS, "location").collect()):
        if (y, m, d) not in present and (y, m, d) not in to_add:
            to_add[(y, m, d)] = loc
    add_partitions(spark, table, [(y, m, d, f"{base.rstrip('/')}/{loc}") for (y, m, d), loc in to_add.items()])
    return present, to_add


def register_partitions(spark: SparkSession, table: str, wanted: DataFrame, base: str) -> DataFrame:
    """Attach the missing month specs and report the table's partitions afterwards.

    One row per spec with its location relative to ``base`` and ``added``
    true for the specs this run attached.
    """
    present, added = attach_missing_partitions(spark, table, wanted, base)
    rows = [
        (y, m, d, _relative(partition_location(spark, table, y, m, d), base), False) for y, m, d in sorted(present)
    ] + [(y, m, d, loc, True) for (y, m, d), loc in added.items()]
    return spark.createDataFrame(rows, REGISTRY_SCHEMA)
