"""Column helpers shared by the text operators.

White space is the six characters space, tab, line feed, vertical tab, form
feed and carriage return; a word is a run of anything else.  A null text has no
words and one empty line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.session import fresh_folder

WHITE = "\t\n\x0b\x0c\r "
WHITE_RUN = r"[\x20\x09-\x0D]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stripped(text: Column) -> Column:
    """The text without white space at its ends; null becomes empty."""
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))


def words(text: Column) -> Column:
    """The words of a text in order."""
    bare = stripped(text)
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, WHITE_RUN))


def lines(text: Column) -> Column:
    """The lines of a text; only a line feed ends a line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case and every other letter as it is."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))


def packed(docs: DataFrame, **columns: Column) -> DataFrame:
    """The given working columns beside ``row``, a struct of all columns of ``docs``.

    Columns that ``docs`` happens to share with an operator's working names stay
    out of its way.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return docs.select(whole, *[c.alias(name) for name, c in columns.items()])


def unpacked(df: DataFrame, columns: list[str], results: dict[str, Column]) -> DataFrame:
    """The packed ``columns`` again with the results; a result replaces a column of its name."""
    kept = [results.pop(c).alias(c) if c in results else F.col(f"row.`{c}`") for c in columns]
    return df.select(*kept, *[c.alias(name) for name, c in results.items()])


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the table instead of repeating the work, also after an
    executor is lost.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
