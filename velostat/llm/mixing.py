"""Mixes sources into one training stream so that each supplies its target share of words.

The documents of a source are laid end to end in a shuffled order and cut into
blocks of equal word count.  The blocks of all sources are numbered one after
another, each source owning a stretch as long as its quota.  Block number b goes
to the slot whose van der Corput point is b, so every stretch of the stream
holds all sources in about their target shares, and a rerun gives the same
stream.  A source whose target exceeds its size is read again from its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostat.llm.texts import words, written

MAX_REPEATS = 3
BLOCK_WORDS = 1024
GROUP_DOCUMENTS = 8192  # documents of a source whose sizes are summed up in one go


def document_sizes(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and ``copy`` of every row, written once.

    ``copy`` counts from 0 the rows that are equal in the other three.
    """
    sizes = docs.select("doc_id", "source", F.size(words(F.col(text_col))).cast("long").alias("size"))
    counted = sizes.groupBy("doc_id", "source", "size").agg(F.count("*").cast("int").alias("n"))
    copies = F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("copy")
    return written(counted.select("doc_id", "source", "size", copies), "document-sizes")


def cyclic_weights(sizes: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """One row per source: its size and a weight, dealt in turn over the sources by code point, null last."""
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(by_name) - 1) % len(cycle) + 1
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), turn))
    )


def source_targets(weights: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds ``target``: the words each source is to supply.

    All sizes together are shared by weight.  No source gets over ``max_repeats``
    times its size; what it can't take is shared by the others, again by weight.
    The windows here run over one row per source.
    """
    cap = max_repeats * F.col("source_size")
    filling = Window.orderBy(cap / F.col("weight"), F.asc_nulls_last("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    full = F.coalesce(F.sum(cap).over(before), F.lit(0))
    levels = weights.withColumn(
        "level", (F.sum("source_size").over(every) - full) / F.sum("weight").over(after)
    ).withColumn("reached", F.col("level") <= cap / F.col("weight"))
    # The sources are full from the smallest cap per weight on, up to the first that the level doesn't fill.
    level = F.first(F.when(F.col("reached"), F.col("level")), ignorenulls=True).over(
        filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return levels.withColumn("target", F.least(cap.cast("double"), level * F.col("weight"))).drop("level", "reached")


def block_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Adds the whole words to take, and the number of the source's first block."""
    quota = targets.withColumn("to_take", F.round("target").cast("long"))
    blocks = F.ceil(F.col("to_take") / block_words)
    before = Window.orderBy(F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    return quota.withColumn("first_block", F.coalesce(F.sum(blocks).over(before), F.lit(0))).withColumn(
        "blocks", blocks
    )


def laid_out(sizes: DataFrame, seed: int) -> DataFrame:
    """Adds ``at``: the words of the source that come before the document in its shuffled order.

    A source is summed up in groups of a few thousand documents, then over the
    groups, so a large source is the work of many tasks.
    """
    groups = max(1, sizes.count() // GROUP_DOCUMENTS)
    shuffled = sizes.withColumn("order", F.xxhash64(F.lit(seed) + F.col("copy"), "doc_id", "size")).withColumn(
        "group", F.pmod("order", F.lit(groups))
    )
    totals = shuffled.groupBy("source", "group").agg(F.sum("size").alias("group_size"))
    before = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        F.col("source").alias("of"), F.col("group").alias("in"), F.coalesce(F.sum("group_size").over(before), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("source", "group").orderBy("order", "doc_id", "size", "copy").rowsBetween(Window.unboundedPreceding, -1)
    placed = shuffled.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    match = F.col("source").eqNullSafe(F.col("of")) & (F.col("group") == F.col("in"))
    return placed.join(starts, match).withColumn("at", F.col("start") + F.col("inside")).drop(
        "of", "in", "start", "inside", "order", "group"
    )


def van_der_corput(number: Column, bits: int) -> Column:
    """The slot whose van der Corput point, scaled to whole numbers of ``bits`` binary digits, is ``number``."""
    return F.conv(F.reverse(F.lpad(F.bin(number), bits, "0")), 2, 10).cast("long")


def stream_quotas(weights: DataFrame, block_words: int, max_repeats: int) -> tuple[DataFrame, int]:
    """The sources' quotas, and how many binary digits the slots of all their blocks need."""
    quotas = written(block_quotas(source_targets(weights, max_repeats), block_words), "source-quotas")
    n_blocks = quotas.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]
    return quotas, max(1, int(n_blocks).bit_length())


def mix_sources(
    sizes: DataFrame, weights: DataFrame, block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS, seed: int = 0
) -> DataFrame:
    """The mixed stream: rows of ``slot``, ``block_at``, the document, ``round``, ``first_word`` and ``n_words``.

    ``sizes`` comes from ``document_sizes``, ``weights`` has ``source``,
    ``source_size`` and a positive ``weight``.  Ordering by slot, then by
    ``block_at``, gives the stream.  A document that a block boundary cuts has a
    row for each part; ``round`` counts the readings of its source.  Documents
    without words have no rows, and an empty table gives an empty stream.
    """
    quotas, bits = stream_quotas(weights, block_words, max_repeats)
    sources = quotas.select(F.col("source").alias("of"), "source_size", "target", "to_take", "first_block")
    read = laid_out(sizes, seed).join(sources, F.col("source").eqNullSafe(F.col("of"))).where("size > 0")
    rounds = read.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
    begin = F.col("at") + F.col("round") * F.col("source_size")
    end = F.least(begin + F.col("size"), F.col("to_take"))
    taken = rounds.withColumn("begin", begin).withColumn("end", end).where("begin < end")
    blocks = F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))
    parts = taken.withColumn("block", F.explode(blocks))
    part_begin = F.greatest("begin", F.col("block") * block_words)
    part_end = F.least("end", (F.col("block") + 1) * block_words)
    return parts.select(
        van_der_corput(F.col("first_block") + F.col("block"), bits).alias("slot"),
        (part_begin - F.col("block") * block_words).alias("block_at"),
        "doc_id", "source", "size", "copy", "round",
        (part_begin - F.col("begin")).alias("first_word"),
        (part_end - part_begin).alias("n_words"),
    )


def document_shares(sizes: DataFrame, weights: DataFrame, stream: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Every document with its source's size and target and the words that the stream takes from it."""
    taken = stream.groupBy("doc_id", "source", "size", "copy").agg(F.sum("n_words").alias("taken"))
    taken = taken.select(*[F.col(c).alias(f"mixed_{c}") for c in taken.columns])
    targets = source_targets(weights, max_repeats).select(F.col("source").alias("of"), "source_size", "target")
    same = (
        F.col("doc_id").eqNullSafe(F.col("mixed_doc_id"))
        & F.col("source").eqNullSafe(F.col("mixed_source"))
        & (F.col("size") == F.col("mixed_size"))
        & (F.col("copy") == F.col("mixed_copy"))
    )
    return (
        sizes.join(taken, same, "left")
        .join(targets, F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "source", "size", "source_size", "target", F.coalesce("mixed_taken", F.lit(0)).alias("taken"))
    )


def whole_documents(
    sizes: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS, seed: int = 0, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """The mixed stream in whole documents: ``doc_id`` and ``copy`` once for each time that a document is taken.

    A source is read in shuffled order, in full as often as its target allows.
    After that a document is taken if at least half of it fits into what is left
    of the target, else passed over for the next ones, until less than a
    hundredth of the target is missing.  None is taken over ``max_repeats`` times.

    Blocks lie as in ``mix_sources``, and a document stays whole in the block in
    which it begins.  Ordering by ``slot``, then by ``block_at``, gives the stream.
    """
    quotas, bits = stream_quotas(weights, block_words, max_repeats)
    gaps = written(
        quotas.where("source_size > 0").selectExpr(
            "source of", "source_size", "first_block", "to_take goal", "to_take div source_size readings", "to_take % source_size gap"
        ),
        "source-gaps",
    )
    same = F.col("source").eqNullSafe(F.col("of"))
    place = ["doc_id", "copy", "first_block", "begin"]
    read = sizes.where("size > 0")
    in_full = F.posexplode(F.array_repeat(F.lit(0), F.col("readings").cast("int"))).alias("reading", "_")
    taken = laid_out(read, seed).join(gaps, same).select("*", in_full)
    taken = taken.withColumn("begin", F.col("reading") * F.col("source_size") + F.col("at")).select(place)
    for again in range(max_repeats):
        left = read
        while True:
            missing = gaps.where((100 * F.col("gap") > F.col("goal")) & (F.col("readings") + again < max_repeats))
            if missing.isEmpty():
                return in_blocks(taken, bits, block_words)
            fitting = left.join(missing, same).where("size <= 2 * gap").select(*sizes.columns, "first_block", "goal", "gap")
            placed = written(laid_out(fitting, seed).withColumn("fits", F.expr("2 * at + size <= 2 * gap")), "gap-documents")
            added = placed.where("fits")
            filled = added.groupBy(F.col("source").alias("by")).agg(F.sum("size").alias("filled"))
            if added.isEmpty():
                break
            taken = taken.unionByName(added.withColumn("begin", F.expr("goal - gap + at")).select(place))
            rest = F.col("gap") - F.coalesce("filled", F.lit(0))
            joined = gaps.join(filled, F.col("of").eqNullSafe(F.col("by")), "left")
            gaps = written(joined.withColumn("gap", rest).select(gaps.columns), "source-gaps")
            left = placed.where("not fits").select(*sizes.columns)
    return in_blocks(taken, bits, block_words)


def in_blocks(taken: DataFrame, bits: int, block_words: int) -> DataFrame:
    """``doc_id`` and ``copy`` with the slot of the block in which the document begins, and its place there."""
    block = F.floor(F.col("begin") / block_words)
    slot = van_der_corput(F.col("first_block") + block, bits)
    return taken.select("doc_id", "copy", slot.alias("slot"), (F.col("begin") - block * block_words).alias("block_at"))
