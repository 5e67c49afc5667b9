"""Mixing the sources of a corpus to target weights.

Each source's documents are laid end to end and packed into blocks of a fixed
number of words. A source's share of the mix is read off an endless tape of its
blocks: every pass over the source runs through its full blocks in an order
given by a pseudorandom permutation of their numbers, then through the short
last block, and the tape stops at the source's target to the word. A multinomial draw
deals the slots of the tape to the output shards; since each source's total is
fixed first, its draw over the shards is independent of the other sources'.
Slots and blocks meet in a join on the block number, so no permutation is ever
stored.

Null text and text of white space only have no words; such documents are
listed with nothing taken. Every row is a document of its own, known by its
key, a hash of its text and source, and a number among rows equal in these, so
keys may be missing or shared. A null source is a source of its own, after all
others.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.config import DEFAULT_SEED
from riskloom.llm import tables

BLOCK_WORDS = 512
# A shard of the mix holds about so many words.
SHARD_WORDS = 50_000_000
# A small mix has at least so many shards, for as many readers.
MIN_SHARDS = 16
# Slots that are listed together.
SLOTS_PER_ROW = 1024
# No source is repeated more often than this.
MAX_PASSES = 3
# Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (1, 2, 3)
# Groups that each source's documents are numbered in.
ORDER_GROUPS = 4096

# What tells rows apart.
ROW = ["key", "row_hash", "copy"]

WORD = r"[^\x20\x09-\x0D]+"


def target_sizes(sizes: list[int], weights: list[float], max_passes: int = MAX_PASSES) -> list[float]:
    """Share the total of ``sizes`` by weight, with no target above ``max_passes`` times its size.

    What a capped source cannot take goes to the others by weight.
    """
    targets, left, free = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while free:
        share = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * share > max_passes * sizes[i]}
        for i in full or free:
            targets[i] = float(max_passes * sizes[i]) if full else weights[i] * share
        left -= sum(targets[i] for i in full)
        free = free - full if full else set()
    return targets


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Image of each ``index`` under a pseudorandom permutation of the numbers below its ``size``.

    A four-round Feistel network permutes the smallest square of a power of two
    that holds them; images outside the range are permuted again until inside,
    which ends because the index itself is inside.
    """
    image = (index % size).astype(np.uint64)
    half = np.array([max(1, -(-int(n - 1).bit_length() // 2)) for n in size], np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    outside = np.ones(len(image), bool)
    while outside.any():
        at = np.flatnonzero(outside)
        left, right = image[at] >> half[at], image[at] & low[at]
        for step in range(4):
            mixed = (right + np.uint64(step + 1)) * np.uint64(0x9E3779B97F4A7C15) ^ seed[at].view(np.uint64)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32)) & low[at]
        image[at] = left << half[at] | right
        outside = image >= size.astype(np.uint64)
    return image.astype(np.int64)


def mix_plan(sized: DataFrame, weights: tuple[float, ...], max_passes: int) -> DataFrame:
    """One row per source: source_no, source, source_size, target."""
    spark = sized.sparkSession
    # One row per source comes to the driver.
    found = [tuple(row) for row in sized.groupBy("source").agg(F.sum("size")).collect()]
    found.sort(key=lambda row: (row[0] is None, row[0] or ""))
    targets = target_sizes([size for _, size in found], [weights[i % len(weights)] for i in range(len(found))], max_passes)
    rows = [(i, source, size, target) for i, ((source, size), target) in enumerate(zip(found, targets))]
    return spark.createDataFrame(rows, "source_no int, source string, source_size long, target double")


def place_documents(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_no, source_size, target and each document's first word in its source."""
    source = sized["source"].eqNullSafe(plan["source"])
    rows = sized.join(plan, source).drop(plan["source"])
    rows = rows.withColumn("part", F.pmod(F.xxhash64(*ROW), F.lit(ORDER_GROUPS)))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("source_no", "part").agg(F.sum("size").alias("part_size"))
    parts = parts.select("source_no", "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("source_no", "part").orderBy(*ROW).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return rows.join(parts, ["source_no", "part"]).withColumn("start", F.col("start") + F.col("part_start")).drop("part", "part_start")


def mix_slots(plan: DataFrame, block_words: int, shard_words: int, seed: int) -> DataFrame:
    """The blocks of the mix: shard, source_no, slot, block, pass and the words taken from the block's start."""
    total = plan.agg(F.sum("source_size")).first()[0] or 0
    shards = max(MIN_SHARDS, round(total / shard_words))

    def draw(source: pa.Array, slots: pa.Array) -> pa.Array:
        """The slots of each source in each shard: shard, first slot and the slot after the last."""
        found = []
        for number, n in zip(source.to_pylist(), slots.to_pylist()):
            ends = np.random.default_rng([seed, number]).multinomial(n, [1 / shards] * shards).cumsum().tolist()
            found.append([{"shard": shard, "first": first, "end": end} for shard, (first, end) in enumerate(zip([0, *ends], ends)) if first < end])
        return pa.array(found, pa.list_(pa.struct({"shard": pa.int32(), "first": pa.int64(), "end": pa.int64()})))

    def block(source: pa.Array, repeat: pa.Array, place: pa.Array, blocks: pa.Array) -> pa.Array:
        columns = [np.asarray(column).astype(np.int64) for column in (source, repeat, place, blocks)]
        return pa.array(permuted(columns[2], columns[3], (columns[0] * MAX_PASSES + columns[1] + 1) * 1_000_003 + seed))

    words = F.round("target").cast("long")
    per_pass = F.ceil(F.col("source_size") / block_words)
    slots = F.expr("words div source_size") * per_pass + F.ceil(F.expr("words % source_size") / block_words)
    drawn = (
        plan.where("source_size > 0").withColumn("words", words).withColumn("per_pass", per_pass)
        .withColumn("slots", slots).where("slots > 0")
        .select("*", F.inline(F.arrow_udf(draw, "array<struct<shard:int,first:bigint,end:bigint>>")("source_no", "slots")))
    )
    # The slots of a large source are made in many tasks.
    runs = drawn.select("*", F.explode(F.sequence("first", F.col("end") - 1, F.lit(SLOTS_PER_ROW))).alias("run")).repartition("source_no", "run")
    rows = runs.select("*", F.explode(F.sequence("run", F.least(F.col("run") + SLOTS_PER_ROW, "end") - 1)).alias("slot"))
    rows = rows.withColumns({"pass": F.expr("slot div per_pass"), "place": F.expr("slot % per_pass"), "full": F.expr(f"source_size div {block_words}")})
    order = F.arrow_udf(block, "bigint")("source_no", "pass", "place", F.greatest("full", F.lit(1)))
    left = F.col("words") - F.col("pass") * F.col("source_size") - F.col("place") * block_words
    return rows.select(
        "shard", "source_no", "slot", "pass",
        F.when(F.col("place") < F.col("full"), order).otherwise(F.col("full")).alias("block"),
        F.least(left, F.lit(block_words)).alias("block_taken"),
    )


def row_hash(text: str, source: str) -> Column:
    """Hash of a row's text and source."""
    return F.xxhash64(F.col(text).cast("string"), F.col(source).cast("string"))


def mix_sources(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    max_passes: int = MAX_PASSES,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """The documents with their place in the mix, and the pieces of them that the mix takes.

    Documents: key, row_hash, copy, size, source, source_size and target (of the
    source). Pieces: shard, source_no, slot, pass, key, row_hash, copy, first_word and n_words;
    the pieces of one slot, in order of the document's ``start``, make up one block.
    """
    spark = documents.sparkSession
    value = F.col(text).cast("string")
    rows = documents.select(
        F.col(key).alias("key"),
        row_hash(text, source).alias("row_hash"),
        F.coalesce(F.regexp_count(value, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.col(source).cast("string").alias("source"),
    )
    equal = rows.groupBy("key", "row_hash", "size", "source").agg(F.count("*").alias("copies"))
    sized = equal.select("key", "row_hash", "size", "source", F.explode(F.expr("sequence(1, cast(copies as int))")).alias("copy"))
    sized = tables.materialize(spark, sized, "sizes")
    plan = mix_plan(sized, weights, max_passes)
    placed = tables.materialize(spark, place_documents(sized, plan), "places")

    blocks = F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")
    pieces = placed.where("size > 0").select(*ROW, "source_no", "start", "size", F.explode(blocks).alias("block"))
    met = pieces.join(mix_slots(plan, block_words, shard_words, seed), ["source_no", "block"])
    block_start = F.col("block") * block_words
    first = F.greatest("start", block_start)
    end = F.least(F.col("start") + F.col("size"), block_start + F.col("block_taken"))
    taken = met.select(
        "shard", "source_no", "slot", "pass", *ROW, "start", (first - F.col("start")).alias("first_word"), (end - first).alias("n_words")
    )
    return placed, taken.where("n_words > 0")


def mixed_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The documents of the mix, each with the text that the mix takes of it.

    Neighbouring pieces keep the white space between them, pieces and passes apart are
    separated by a line break. Documents of which nothing is taken are left out.
    """
    _, pieces = mix_sources(documents, key, text, source, **options)
    in_order = F.sort_array(F.collect_list(F.struct("pass", "first_word", "n_words")))
    takes = pieces.groupBy(*(F.col(c).alias(f"taken_{c}") for c in ROW)).agg(in_order.alias("takes"))

    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        return pa.array([taken_text(value, [tuple(t.values()) for t in found]) for value, found in zip(texts.to_pylist(), lists.to_pylist())], pa.string())

    # The documents' own columns are kept together, so that none clashes with those added here.
    rows = documents.select(F.struct("*").alias("document"), F.col(key).alias("key"), row_hash(text, source).alias("row_hash"))
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("key", "row_hash").orderBy("row_hash")))
    same = F.col("key").eqNullSafe(F.col("taken_key")) & (F.col("row_hash") == F.col("taken_row_hash")) & (F.col("copy") == F.col("taken_copy"))
    own = F.col("document")
    mixed = rows.join(takes, same).withColumn("mixed", F.arrow_udf(cut, "string")(own[text].cast("string"), "takes"))
    return mixed.select(*[(F.col("mixed") if name == text else own[name]).alias(name) for name in documents.columns])


def taken_text(text: str, takes: list[tuple[int, int, int]]) -> str:
    """The words of ``text`` in each (pass, first word, number of words), in order."""
    runs: list[list[int]] = []
    for repeat, first, count in takes:
        if runs and runs[-1][0] == repeat and runs[-1][2] == first:
            runs[-1][2] += count
        else:
            runs.append([repeat, first, first + count])
    words = [match.span() for match in re.finditer(WORD, text)]
    return "\n".join(text if end - first == len(words) else text[words[first][0] : words[end - 1][1]] for _, first, end in runs)


def mix_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and how many of its words the mix takes."""
    placed, pieces = mix_sources(tables.read(spark, tables_dir, "documents"))
    taken = pieces.groupBy(*(F.col(c).alias(f"_{c}") for c in ROW)).agg(F.sum("n_words").alias("taken"))
    same = F.col("key").eqNullSafe(F.col("_key")) & (F.col("row_hash") == F.col("_row_hash")) & (F.col("copy") == F.col("_copy"))
    return placed.join(taken, same, "left").select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"
    )
