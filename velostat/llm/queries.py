"""The text operators applied to whole tables, with the parameters used in production.

Each function takes the session and the folder of the tables, and returns one
row per document, page, vector or repeat.  Texts, ids and files are summarised
by lengths and checksums, so results can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.llm import id_files, line_dedup, mixing, neighbours, packing, phrases, pii, quality, simhash, suffixes, tokens, toxicity, warc
from velostat.sources.tables import read_table

SEQUENCE_TOKENS = 2048


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text", "source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep, by quality rules whose reliability is estimated from their votes."""
    return quality.score_quality(documents(spark, data_dir)).drop("text", "source")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without lines that ten or more of them hold, as line counts and a checksum of what stays."""
    kept = line_dedup.drop_shared_lines(documents(spark, data_dir), min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back, repeated payloads stored once."""
    return warc.archived(read_table(spark, data_dir, "pages")).drop("html")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint over three-word shingles and its group of near-duplicates."""
    groups = simhash.near_duplicates(documents(spark, data_dir), shingle=3, radius=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens: where each piece lies, with a checksum of its ids."""
    pieces = tokens.token_pieces(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), 0, SEQUENCE_TOKENS)
    summed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(summed, SEQUENCE_TOKENS, ["doc_id", "piece", "ids_crc32"])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 1, 2, 3 in turn."""
    sizes = mixing.document_sizes(documents(spark, data_dir))
    weights = mixing.cyclic_weights(sizes)
    stream = mixing.mix_sources(sizes, weights)
    return mixing.document_shares(sizes, weights, stream)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents hold, by document and word position."""
    return suffixes.repeated_passages(documents(spark, data_dir), min_words=50)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document.

    ``base_sha256`` is a checksum of the places of the four counted kinds; ``spans``
    and ``n_spans`` cover the others too.
    """
    found = pii.find_personal_data(documents(spark, data_dir))
    counted = ["email", "ip", "card", "phone"]

    def spans(kinds: list[str]):
        return F.filter("personal_data", lambda s: s["kind"].isin(kinds))

    def places(kinds: list[str]):
        return F.array_join(F.transform(spans(kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(spans([kind])).cast("bigint").alias(f"n_{kind}") for kind in counted]
    return found.select("doc_id", *counts, F.sha2(places(counted), 256).alias("base_sha256"), places(pii.KINDS).alias("spans"), F.size("personal_data").cast("bigint").alias("n_spans"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as packed token ids in id order and read back: place, length and checksum of each."""
    return id_files.round_trip(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), end_id=2)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words in each language whose words belong together most."""
    return phrases.collocations(read_table(spark, data_dir, "documents"), n=2000)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learnt from three quarters of the labels; the rest are held out for testing."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    classifier = toxicity.fit_classifier(documents(spark, data_dir), read_table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.toxicity(documents(spark, data_dir), classifier)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
