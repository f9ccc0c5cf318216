"""Streaming ingest: enrich trip rows, parse CSV lines, keep monthly indicators current.

* ``start_enrich_stream`` appends enriched rows to per-period folders through
  the file sink, whose commit log makes every batch visible exactly once.
* ``start_line_ingest`` parses text lines; each micro-batch writes its parsed
  rows and its quarantined lines under its own batch id with overwrite, so a
  batch re-run after a stop replaces its own output instead of doubling it.
* ``start_indicator_stream``, ``start_demand_stream`` and ``start_position_stream``
  keep sums per month, departures per station and hour, and each bike's last trip
  current.  Each batch stores its own share and reading merges them (``merged``),
  so no watermark is needed: a row counts however late it arrives.

Every query judges rows on their own content, so results do not depend on
how the input is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velostat.functions.slots import hour_start
from velostat.operators import enrich as E
from velostat.operators import kpis as K
from velostat.sources import csv_lines as C
from velostat.sources import enriched as Enr
from velostat.sources.tables import TRIP_ROWS_SCHEMA, monthly_rows
from velostat.streaming.merged import read_merged, start_merged, trigger

TRIP_LINES_SCHEMA = "file_name string, line_no bigint, line string"
KPI_OUTPUT = ["period", "trips", "avg_trip_duration", "avg_trip_distance", "male", "female", "other"]


def trip_rows_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``trip_rows`` Parquet files under ``path`` (a folder or glob) as a stream."""
    reader = spark.readStream.schema(TRIP_ROWS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def trip_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``trip_lines`` Parquet files under ``path`` (a folder or glob) as a stream."""
    reader = spark.readStream.schema(TRIP_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_enrich_stream(
    rows: DataFrame,
    enriched_root: str,
    checkpoint: str,
    as_of_year: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append enriched monthly rows to per-period CSV folders.

    The folder is the stream's own; the batch jobs refuse to write to it.
    """
    published = E.prune_trip_columns(E.enrich_trips(monthly_rows(rows), as_of_year))
    writer = (
        Enr.one_line_texts(published.select(*Enr.STORED_COLUMNS, "period"))
        .writeStream.format("csv")
        .options(**Enr.TABLE_OPTIONS)
        .option("checkpointLocation", checkpoint)
        .partitionBy("period")
        .outputMode("append")
    )
    return trigger(writer, available_now, interval).start(enriched_root)


def read_streamed_enriched(spark: SparkSession, enriched_root: str) -> DataFrame:
    """Rows committed by the enrich stream (the sink's log lists only committed files)."""
    stored = Enr.read_enriched_csv(spark, enriched_root)
    return stored.select("source_file", "line_no", "period", *E.PUBLISHED_COLUMNS)


def start_line_ingest(
    lines: DataFrame,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Parse lines into ``parsed/`` and set bad lines aside into ``quarantine/``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = C.classify_lines(batch).persist()
        try:
            for sub, frame in (
                ("parsed", C.trip_rows_from_lines(classified, ["file_name", "line_no"])),
                ("quarantine", C.bad_lines(classified, ["file_name", "line_no"])),
            ):
                frame.write.mode("overwrite").parquet(f"{out_root}/{sub}/batch={batch_id}")
        finally:
            classified.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now, interval).start()


def read_ingested(spark: SparkSession, out_root: str, part: str) -> DataFrame:
    """``parsed`` rows or ``quarantine`` lines written by the line ingest."""
    return spark.read.option("basePath", f"{out_root}/{part}").parquet(f"{out_root}/{part}/batch=*").drop("batch")


SUMS_SCHEMA = ", ".join(["period string", *[f"{c} bigint" for c in K.SUM_COLUMNS]])


def _summed(sums: DataFrame) -> DataFrame:
    return sums.groupBy("period").agg(*[F.sum(c).alias(c) for c in K.SUM_COLUMNS])


def start_indicator_stream(
    rows: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the sums behind each month's indicators current."""

    def sums(batch: DataFrame) -> DataFrame:
        return K.with_measures(monthly_rows(batch)).groupBy("period").agg(*K.indicator_sums())

    return start_merged(rows, out_path, checkpoint, SUMS_SCHEMA, sums, _summed, available_now, interval)


def read_indicators(spark: SparkSession, out_path: str) -> DataFrame:
    """Each month's indicators so far; also while the stream runs."""
    sums = read_merged(spark, out_path, SUMS_SCHEMA, _summed)
    return sums.withColumns(K.finished_indicators()).select(*KPI_OUTPUT)


DEMAND_SCHEMA = "start_station_id int, hour timestamp_ntz, departures bigint"


def _departures(counts: DataFrame) -> DataFrame:
    return counts.groupBy("start_station_id", "hour").agg(F.sum("departures").alias("departures"))


def start_demand_stream(
    rows: DataFrame,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the departures per start station and hour current; trips without either are skipped."""

    def counts(batch: DataFrame) -> DataFrame:
        begun = monthly_rows(batch).where("start_station_id is not null and starttime is not null")
        return _departures(begun.select("start_station_id", hour_start("starttime").alias("hour"), F.lit(1).alias("departures")))

    return start_merged(rows, out_root, checkpoint, DEMAND_SCHEMA, counts, _departures, available_now, interval)


def read_hourly_demand(spark: SparkSession, out_root: str) -> DataFrame:
    """Departures per start station and hour so far; also while the stream runs."""
    return read_merged(spark, out_root, DEMAND_SCHEMA, _departures)


POSITION_SCHEMA = "bikeid int, stoptime timestamp_ntz, source_file string, line_no bigint, end_station_id int"


def _last_trips(ends: DataFrame) -> DataFrame:
    """Of each bike the trip end with the latest ``stoptime``, then the greatest ``source_file`` and ``line_no``."""
    last = F.max(F.struct("stoptime", "source_file", "line_no", "end_station_id")).alias("last")
    return ends.groupBy("bikeid").agg(last).select("bikeid", "last.*")


def start_position_stream(
    rows: DataFrame,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the last known station of every bike; trips without bike, stop time or end station are skipped."""

    def last(batch: DataFrame) -> DataFrame:
        return _last_trips(monthly_rows(batch).where("bikeid is not null and stoptime is not null and end_station_id is not null"))

    return start_merged(rows, out_root, checkpoint, POSITION_SCHEMA, last, _last_trips, available_now, interval)


def read_positions(spark: SparkSession, out_root: str) -> DataFrame:
    """Where each bike was last put down, and since when; also while the stream runs."""
    last = read_merged(spark, out_root, POSITION_SCHEMA, _last_trips)
    return last.select("bikeid", F.col("end_station_id").alias("station_id"), F.col("stoptime").alias("since"))
