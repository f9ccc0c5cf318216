"""From raw documents to packed training sequences, one stage after another.

Every stage reads what the one before kept, and its result is written to shared
storage before the next begins, so a lost executor costs part of one stage.
Texts are joined with keys by hashing the keys; only the mix puts texts in order.
Documents are told apart by id and text, so ids may repeat or be missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.llm import line_dedup, mixing, packing, quality, simhash, tokens
from velostat.llm.queries import SEQUENCE_TOKENS, tokenizer_file
from velostat.llm.texts import written
from velostat.sources.tables import read_table

SPREAD = 1327217885  # 2**31 by the golden ratio: being odd, it gives every number below 2**31 another one, evenly spread


def row_key() -> Column:
    """A hash of id and text; only rows that repeat a document share it."""
    return F.xxhash64("doc_id", "text")


def keep_clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality rules take for junk."""
    return quality.score_quality(docs).where("kept").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts the lines that ten or more documents hold; ``n_chars`` follows the text."""
    kept = line_dedup.drop_shared_lines(docs, min_documents=10).select(*docs.columns)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return kept.withColumn("n_chars", length)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates, the one with the smallest id; rows without an id come last."""
    keyed = docs.withColumn("row_key", row_key())
    rows = keyed.groupBy("row_key").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    groups = simhash.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"), shingle=3, radius=3)
    groups = groups.groupBy(F.col("doc_id").alias("row_key")).agg(F.min("component_id").alias("group"))
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row_key", "copies")).alias("first")
    kept = written(rows.join(groups, "row_key").groupBy("group").agg(first).select("first.row_key", "first.copies"), "kept-rows")
    single = keyed.join(kept.where("copies = 1").hint("shuffle_hash"), "row_key", "left_semi")
    repeated = kept.where("copies > 1")
    if not repeated.isEmpty():
        single = single.unionByName(keyed.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"]))
    return single.select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixed stream, in order: whole documents up to three times, all sources in about their target shares throughout."""
    keyed = docs.withColumn("row_key", row_key())
    sizes = mixing.document_sizes(keyed.select(F.col("row_key").alias("doc_id"), "source", "text"))
    taken = mixing.whole_documents(sizes, mixing.cyclic_weights(sizes)).select(F.col("doc_id").alias("row_key"), "slot", "block_at")
    return keyed.join(written(taken, "mixed-rows").hint("shuffle_hash"), "row_key").orderBy("slot", "block_at").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the ids of all documents into sequences of 2048; in order of ``sequence_id`` they hold all sources evenly.

    Pieces of one length follow the mix.  The packing begins with the longest, so
    its sequences are numbered anew, neighbours far apart.
    """
    pieces = tokens.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), 0, SEQUENCE_TOKENS)
    packed = packing.pack(pieces.withColumn("at", F.monotonically_increasing_id()), SEQUENCE_TOKENS, ["at"])
    return packed.drop("at").withColumn("sequence_id", F.col("sequence_id") * SPREAD % (1 << 31))


STAGES = [
    ("quality rules", keep_clean_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
