"""Results that a stream keeps current by merging.

Each batch's share of the result is stored once, under the batch's id, so a
batch that runs again after a stop replaces its own share.  Reading merges the
shares.  Every hundred batches all earlier shares are merged into one, which
keeps reading cheap however long the stream runs.  Only folders that are written
to the end are read, and none is replaced while others may read it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BLOCK = 100  # batches between two merges

Step = Callable[[DataFrame], DataFrame]


def trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def finished(spark: SparkSession, pattern: str) -> list[str]:
    """The folders that match the pattern and whose write is complete."""
    context = spark.sparkContext
    marks = context._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(marks)
    return [mark.getPath().getParent().toString() for mark in found or []]


def latest_block(spark: SparkSession, root: str) -> int:
    return max([int(folder.rsplit("=", 1)[1]) for folder in finished(spark, f"{root}/merged/block=*")], default=0)


def read_merged(spark: SparkSession, root: str, schema: str, merge: Step) -> DataFrame:
    """The result over all batches so far; empty before the first one."""
    block = latest_block(spark, root)
    folders = finished(spark, f"{root}/merged/block={block}") + finished(spark, f"{root}/parts/block={block}/batch=*")
    return merge(spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema))


def start_merged(
    rows: DataFrame, root: str, checkpoint: str, schema: str, summarise: Step, merge: Step, available_now: bool, interval: str
) -> StreamingQuery:
    """Keep ``merge`` of every batch's ``summarise`` current under ``root``.

    ``merge`` takes and returns rows of ``schema``; merging in any order and
    grouping must give the same result.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, block = batch.sparkSession, batch_id // BLOCK
        if block > latest_block(spark, root):
            read_merged(spark, root, schema, merge).write.mode("overwrite").parquet(f"{root}/merged/block={block}")
        summarise(batch).write.mode("overwrite").parquet(f"{root}/parts/block={block}/batch={batch_id}")

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now, interval).start()
