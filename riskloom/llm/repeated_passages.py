"""Removing passages that occur more than once in a corpus.

Every window of consecutive words that also starts somewhere else is removed,
in all its places. To find them without comparing all text with all text, a
document is cut into overlapping segments, each the run of windows with the
same smallest hash among their shorter word groups. Equal windows share that
hash, so they fall into segments of the same key. Segments whose key has only
one place in the corpus are done with. The others, each distinct text once, go by key to shards,
where a compressed FM-index of the shard's segments is searched with them.

A very common phrase can bring many different segments under one key. Such
segments are cut into their single windows, which spread evenly and meet again
only if they are equal.

Words are runs between ASCII white space, taken as they are. Null text has
none. Repeated rows are documents of their own and lose what they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskloom.llm import tables
from riskloom.llm.fm_index import FmIndex

WINDOW_WORDS = 35
# Words in the groups that key a window.
KEY_WORDS = 8
# Windows in a segment, at most.
SEGMENT_WINDOWS = 32
# Segments in a shard's index, about, and different segments under one key beyond which they are cut up.
SHARD_SEGMENTS = 8000
KEY_SEGMENTS = 1000

_SEGMENT = pa.struct({"key": pa.int64(), "first": pa.int32(), "n_words": pa.int32(), "n_keys": pa.int32()})
_SEGMENT_SQL = "array<struct<key:bigint,first:int,n_words:int,n_keys:int>>"
_RANGE = pa.struct({"first": pa.int32(), "end": pa.int32()})


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


def cut_segments(words: list[bytes], window: int = WINDOW_WORDS) -> list[dict[str, int]]:
    """Segments that together hold every window: key, first word, number of words and of places of the key."""
    if len(words) < window:
        return []
    wanted = window - KEY_WORDS + 1
    keys = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    span = 1
    while span < KEY_WORDS:
        keys = mixed(keys[:-span] * np.uint64(0x9E3779B97F4A7C15) + keys[span:])
        span *= 2
    groups = keys
    repeats = len(np.unique(groups)) < len(groups)
    # The smallest key of each window, from those of ever longer stretches.
    span = 1
    while span < wanted:
        step = min(span, wanted - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    ends = np.append(starts[1:], len(keys))
    found = []
    for start, end in zip(starts.tolist(), ends.tolist()):
        for first in range(start, end, SEGMENT_WINDOWS):
            windows = min(SEGMENT_WINDOWS, end - first)
            places = int((groups[first : first + windows + wanted - 1] == keys[first]).sum()) if repeats else 1
            found.append({"key": int(keys[first].view(np.int64)), "first": first, "n_words": windows + window - 1, "n_keys": places})
    return found


def covered(repeats: np.ndarray, window: int = WINDOW_WORDS) -> list[dict[str, int]]:
    """Word ranges covered by the windows flagged in ``repeats``."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], repeats, [False]]).astype(np.int8)))
    return [{"first": a, "end": b + window - 1} for a, b in edges.reshape(-1, 2).tolist()]


def search_shard(shard: pa.Table) -> pa.Table:
    """Index the shard's segments and search it with each: id and repeated word ranges."""
    number: dict[str, int] = {}
    sequences = [
        np.array([number.setdefault(word, len(number) + 1) for word in text.split(" ")], np.int64) for text in shard["text"].to_pylist()
    ]
    index = FmIndex(np.concatenate([np.append(sequence, 0) for sequence in sequences]), WINDOW_WORDS)
    copies = shard["copies"].to_pylist()
    ranges = [covered((found > 1) | (n > 1)) for found, n in zip(index.window_matches(sequences), copies)]
    return pa.Table.from_arrays([shard["key"], shard["hash"], pa.array(ranges, pa.list_(_RANGE))], ["key", "hash", "ranges"])


def repeated_ranges(segments: DataFrame) -> DataFrame:
    """Repeated word ranges of distinct segments (key, hash, text, copies), by key and hash."""
    shards = max(1, segments.count() // SHARD_SEGMENTS)
    dealt = segments.withColumn("shard", F.pmod("key", F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(search_shard, "key bigint, hash bigint, ranges array<struct<first:int,end:int>>")


def distinct_texts(segments: DataFrame) -> DataFrame:
    """Each text once, with the number of its copies."""
    return segments.groupBy("key", "hash").agg(F.min("text").alias("text"), F.sum("copies").alias("copies"))


def remove_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, n_words, n_removed and kept_text (the words left, joined by single spaces)."""
    spark = documents.sparkSession
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = documents.select(F.col(key).alias("doc"), value.alias("text")).withColumn("doc_hash", F.xxhash64("text"))

    def segments_of(texts: pa.Array) -> pa.Array:
        return pa.array([cut_segments(value.encode().split()) for value in texts.to_pylist()], pa.list_(_SEGMENT))

    def segment_texts(texts: pa.Array, lists: pa.Array) -> pa.Array:
        found = []
        for value, places in zip(texts.to_pylist(), lists.to_pylist()):
            words = value.encode().split()
            found.append([b" ".join(words[p["first"] : p["first"] + p["n_words"]]).decode() for p in places])
        return pa.array(found, pa.list_(pa.string()))

    def kept(texts: pa.Array, lists: pa.Array) -> pa.Array:
        found = []
        for value, ranges in zip(texts.to_pylist(), lists.to_pylist()):
            words = value.encode().split()
            keep = np.ones(len(words), bool)
            for r in ranges or ():
                keep[r["first"] : r["end"]] = False
            left = [words[i] for i in np.flatnonzero(keep)] if ranges else words
            found.append({"n_words": len(words), "n_removed": len(words) - len(left), "kept_text": b" ".join(left).decode()})
        return pa.array(found, pa.struct({"n_words": pa.int64(), "n_removed": pa.int64(), "kept_text": pa.string()}))

    segments = rows.select("doc", "doc_hash", F.inline(F.arrow_udf(segments_of, _SEGMENT_SQL)("text")))
    segments = tables.materialize(spark, segments, "segments")
    shared = segments.groupBy("key").agg(F.sum("n_keys").alias("n")).where("n > 1").select("key")
    places = segments.join(shared, "key").groupBy(F.col("doc").alias("_doc"), F.col("doc_hash").alias("_hash"))
    places = places.agg(F.collect_set(F.struct("key", "first", "n_words")).alias("places"))
    same = F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("doc_hash") == F.col("_hash"))
    texts = F.arrow_udf(segment_texts, "array<string>")("text", "places")
    cut = rows.join(places, same).select("doc", "doc_hash", F.inline(F.arrays_zip("places", texts.alias("text"))))
    cut = cut.select("doc", "doc_hash", "places.key", "places.first", "text", F.xxhash64("text").alias("hash"), F.lit(1).alias("copies"))
    cut = tables.materialize(spark, cut, "shared-segments")
    distinct = tables.materialize(spark, distinct_texts(cut), "distinct-segments")

    # Few keys or none are crowded; as a written table their size is known, so the joins need not deal out the texts.
    crowded = distinct.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > KEY_SEGMENTS).select("key")
    crowded = tables.materialize(spark, crowded.coalesce(1), "crowded-keys")
    ranges = repeated_ranges(distinct.join(crowded, "key", "left_anti")).unionByName(_by_window(distinct.join(crowded, "key")))
    found = cut.select("doc", "doc_hash", "key", "hash", F.col("first").alias("start")).join(ranges, ["key", "hash"])
    found = found.select("doc", "doc_hash", "start", F.inline("ranges"))
    found = found.groupBy(F.col("doc").alias("_doc"), F.col("doc_hash").alias("_hash")).agg(
        F.collect_set(F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("end")).alias("end"))).alias("ranges")
    )
    result = F.arrow_udf(kept, "struct<n_words:bigint,n_removed:bigint,kept_text:string>")("text", "ranges")
    return rows.join(found, same, "left").select(F.col("doc").alias(key), result.alias("kept")).select(key, "kept.*")


def _by_window(segments: DataFrame) -> DataFrame:
    """``repeated_ranges`` of segments whose key is crowded, with every window searched by itself."""

    def windows(texts: pa.Array) -> pa.Array:
        words = [text.split(" ") for text in texts.to_pylist()]
        cut = [[" ".join(w[i : i + WINDOW_WORDS]) for i in range(len(w) - WINDOW_WORDS + 1)] for w in words]
        return pa.array(cut, pa.list_(pa.string()))

    single = segments.select("key", "hash", "copies", F.posexplode(F.arrow_udf(windows, "array<string>")("text")).alias("at", "text"))
    single = single.withColumns({"window": F.xxhash64("text"), "check": F.xxhash64(F.reverse("text"))})
    spread = single.select(F.col("window").alias("key"), F.col("check").alias("hash"), "text", "copies")
    ranges = repeated_ranges(tables.materialize(segments.sparkSession, distinct_texts(spread), "single-windows"))
    repeated = ranges.where(F.size("ranges") > 0).select(F.col("key").alias("window"), F.col("hash").alias("check"))
    place = F.struct(F.col("at").alias("first"), (F.col("at") + WINDOW_WORDS).alias("end"))
    return single.join(repeated, ["window", "check"]).groupBy("key", "hash").agg(F.collect_list(place).alias("ranges"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many of them repeat a passage, and a digest of the text that is left."""
    kept = remove_repeated_passages(tables.read(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
