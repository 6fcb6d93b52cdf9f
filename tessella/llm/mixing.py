"""Mixing of text sources to target weights by index permutations.

The words of each source, in a fixed order, are cut into blocks of equal
length. The mix is a sequence of slots, split into output shards. A
pseudorandom permutation of all slots decides which source fills which slot:
the number of slots that a source gets in a shard is then a multinomial draw,
with the totals held at the targets. A second permutation, one per source,
says which block the slot takes, so that every block is used once before any
is used again. Both permutations are computed from the index, so nothing is
shuffled to draw them and reruns agree. The mixed documents come in the order
of the slots, shard by shard, so that every stretch of the output has the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.llm.columns import WORD, settle, shuffle_width
from tessella.sources.tables import read_table

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No source, and no document, is used more often than this.
MOST_REPEATS = 3
BLOCK_WORDS = 1024
#: Blocks that even a small source has; below this number its blocks are shorter.
LEAST_BLOCKS = 400
#: Slots of an output shard, about a million words.
SHARD_SLOTS = 1024
#: One for each step of a permutation: odd, and small enough for exact products with any index.
MULTIPLIERS = (1_664_525, 1_103_515, 1_140_671, 1_597_333, 1_299_709, 1_583_459,
               1_376_313, 1_750_013, 1_234_577, 1_999_993, 1_618_033, 1_414_213)


def permuted(index: Column, size: Column, seed: Column) -> Column:
    """A pseudorandom permutation of ``0 .. size-1``, computed for one index.

    Each step mixes the bits of the indices below the largest power of two
    that fits (an odd multiplier, then a shifted XOR: both can be undone), and
    turns the whole range by some way, so that the next step mixes the rest too.
    With fewer than about twelve steps, neighbours stay together.
    """
    bits = F.length(F.bin(size)) - 1
    power = F.call_function("shiftleft", F.lit(1).cast("long"), bits)

    def step(index: Column, multiplier: Column) -> Column:
        mixed = F.pmod(index * multiplier + F.pmod(F.xxhash64(seed, multiplier), power), power)
        mixed = mixed.bitwiseXOR(F.call_function("shiftright", mixed, (bits / 2).cast("int") + 1))
        return F.pmod(F.when(index < power, mixed).otherwise(index) + F.pmod(F.xxhash64(multiplier, seed), size), size)

    return F.aggregate(F.array(*(F.lit(m).cast("long") for m in MULTIPLIERS)), index, step)


def with_row_key(documents: DataFrame) -> DataFrame:
    """Add ``row_key`` and ``row_copy``, which together name a row also where ids or whole rows repeat."""
    content = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in ("doc_id", "source", "text")]
    order = Window.partitionBy("row_key").orderBy("doc_id", "source")
    return documents.withColumn("row_key", F.xxhash64(*content)).withColumn("row_copy", F.row_number().over(order))


def count_words(documents: DataFrame) -> DataFrame:
    """``doc_id, source, row_key, row_copy, size``: the number of words of every row."""
    words = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD)).cast("long")
    return with_row_key(documents.select("doc_id", "source", "text").withColumn("size", words)).drop("text")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """How many words the mix should take from each source.

    The whole size is shared by weight; what a source cannot take within
    ``most_repeats`` times its size goes to the others. With the sources in
    the order in which they reach their limit, the share of one unit of weight
    is what the sources before leave for those from here on, where that is
    largest. The windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0))
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size")) \
        .withColumn("number", F.row_number().over(by_name).cast("long")) \
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(F.col("number") - 1, F.lit(len(weights))).cast("int"))) \
        .withColumn("most", F.col("source_size") * most_repeats) \
        .withColumn("share", left / F.sum("weight").over(onward)) \
        .withColumn("share", F.max("share").over(Window.partitionBy())) \
        .select("source", "number", "source_size",
                F.least(F.col("most").cast("double"), F.col("share") * F.col("weight")).alias("target"))


def plan_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add the length and number of blocks of each source, its number of draws and its first slot."""
    length = F.greatest(F.lit(1), F.least(F.lit(block_words), (F.col("source_size") / LEAST_BLOCKS).cast("long")))
    draws = F.round(F.col("target") * F.col("blocks") / F.greatest(F.col("source_size"), F.lit(1))).cast("long")
    return targets.withColumn("block_words", length.cast("long")) \
        .withColumn("blocks", F.ceil(F.col("source_size") / F.col("block_words")).cast("long")) \
        .withColumn("draws", F.least(F.col("blocks") * MOST_REPEATS, draws)) \
        .withColumn("first_slot", F.sum("draws").over(Window.orderBy("number")) - F.col("draws")) \
        .withColumn("slots", F.sum("draws").over(Window.partitionBy()))


def draw_slots(plan: DataFrame, seed: int = 0, stretch: int = 10_000) -> DataFrame:
    """The mix as ``shard, slot, number, block``: which block of which source fills each slot."""
    draws = plan.filter("draws > 0") \
        .withColumn("from", F.explode(F.expr(f"sequence(0L, draws - 1, {stretch}L)"))) \
        .repartition(shuffle_width(plan.sparkSession), "number", "from") \
        .withColumn("draw", F.explode(F.expr(f"sequence(from, least(from + {stretch}, draws) - 1)")))
    slot = permuted(F.col("first_slot") + F.col("draw"), F.col("slots"), F.lit(seed))
    block = permuted(F.pmod("draw", "blocks"), F.col("blocks"), F.col("number") + seed + 1)
    return draws.select("number", slot.alias("slot"), block.alias("block")).withColumn("shard", shard_of(F.col("slot")))


def shard_of(slot: Column) -> Column:
    """The output shard of a slot."""
    return F.floor(slot / SHARD_SLOTS)


def cut_blocks(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """The share of every document in every block of its source: ``first_word`` and ``words``.

    The running word count of a source is taken in as many strands as there
    are shuffle partitions, so that one large source is not one task's work.
    A document without words has a single row without a block.
    """
    strands = shuffle_width(sizes.sparkSession)
    rows = sizes.join(plan.withColumnRenamed("source", "planned"), F.col("source").eqNullSafe(F.col("planned"))) \
        .withColumn("strand", F.pmod("row_key", F.lit(strands)))
    starts = rows.groupBy("number", "strand").agg(F.sum("size").alias("strand_size"))
    starts = starts.select("number", "strand", (F.sum("strand_size").over(
        Window.partitionBy("number").orderBy("strand")) - F.col("strand_size")).alias("strand_start"))
    order = Window.partitionBy("number", "strand").orderBy("row_key", "row_copy")
    return rows.withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))) \
        .join(starts, ["number", "strand"]) \
        .withColumn("start", F.expr("strand_start + end - size")) \
        .withColumn("block", F.explode_outer(F.expr(
            "if(size > 0, sequence(start div block_words, (start + size - 1) div block_words), null)"))) \
        .withColumn("first_word", F.expr("greatest(block * block_words - start, 0L)")) \
        .withColumn("words", F.expr("least((block + 1) * block_words - start, size) - first_word"))


def mix(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Draw the mix: how often it takes each stretch of each document.

    Returns ``doc_id, row_key, row_copy, size, source_size, target, block,
    first_word, words, times, slots``, with at least one row per document;
    ``slots`` are the places in the mix that the stretch fills, one for each time.
    A null text has no words and a null source is a source of its own, last in
    order. Repeated rows take part as rows of their own, a very long text is
    spread over many blocks, and an empty table gives an empty result.
    """
    sizes = settle(count_words(documents))
    plan = settle(plan_blocks(source_targets(sizes)))
    drawn = draw_slots(plan, seed).groupBy("number", F.col("block").alias("place")) \
        .agg(F.sort_array(F.collect_list("slot")).alias("drawn"))
    # Documents without words have no block; by strand they are not all one key. Both sides grow with the input.
    return cut_blocks(sizes, plan).withColumn("place", F.expr("coalesce(block, -1 - strand)")) \
        .join(drawn.hint("merge"), ["number", "place"], "left") \
        .withColumn("slots", F.coalesce("drawn", F.array().cast("array<long>"))) \
        .select("doc_id", "row_key", "row_copy", "size", "source_size", "target", "block", "first_word", "words",
                F.size("slots").cast("long").alias("times"), "slots")


def mixed_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mix as documents: a row for each unbroken stretch of words that it takes.

    All columns of the input are kept; ``text`` holds the stretch with its own
    white space and ``n_chars``, where present, its length. What the mix takes
    several times comes as several rows. The rows are dealt by output shard and
    sorted by slot within it, so that written files hold the mix in its order.
    """
    document = ["row_key", "row_copy"]
    order = Window.partitionBy(*document, "turn").orderBy("block")
    stretches = mix(documents, seed).filter("times > 0") \
        .select("*", F.posexplode("slots").alias("turn", "slot")) \
        .withColumn("run", F.col("block") - F.row_number().over(order)) \
        .groupBy(*document, "turn", "run") \
        .agg(F.min("first_word").cast("int").alias("first_word"), F.sum("words").cast("int").alias("words"),
             F.first("size").alias("size"), F.min("slot").alias("slot"))
    words = F.regexp_extract_all("text", F.lit(f"[\\x20\\x09-\\x0D]*{WORD}"), F.lit(0))
    part = F.when(F.col("words") == F.col("size"), F.col("text")) \
        .otherwise(F.array_join(F.slice(words, F.col("first_word") + 1, F.col("words")), ""))
    rows = with_row_key(documents.select("doc_id", "source", "text", F.struct("*").alias("document")))
    taken = rows.join(stretches, document).select("document", "slot", part.alias("part"))
    changed = F.col("document").withField("text", F.col("part"))
    if "n_chars" in documents.columns:
        changed = changed.withField("n_chars", F.char_length("part").cast(documents.schema["n_chars"].dataType))
    return taken.select(changed.alias("document"), "slot", shard_of(F.col("slot")).alias("shard")) \
        .repartition("shard").sortWithinPartitions("shard", "slot").select("document.*")


def mixed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all documents takes from each, next to the targets of their sources.

    ``first_shard`` is the first output shard that has words of the document.
    """
    return mix(read_table(spark, data_dir, "documents")) \
        .groupBy("row_key", "row_copy", "doc_id", "size", "source_size", "target") \
        .agg(F.coalesce(F.sum(F.col("words") * F.col("times")), F.lit(0)).alias("taken"),
             F.min(shard_of(F.get("slots", F.lit(0)))).alias("first_shard")) \
        .select("doc_id", "size", "source_size", "target", "taken", "first_shard")
