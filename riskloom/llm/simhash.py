"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint has one bit per bit of a 64-bit hash, set when more than half of
the document's shingles have it set. Fingerprints that differ in few bits are
found by covering locality-sensitive hashing: each bit position carries a short
binary code, and table ``v`` keeps the positions whose code has odd overlap
with ``v``. The codes of up to ``radius`` positions always leave some ``v``
untouched, so every pair within the radius agrees in at least one table.

Buckets with many members are divided by a further set of covering masks,
which again keeps every pair together somewhere, until they are small.

Null, empty and wordless text has fingerprint zero and is linked like any
other. Repeated rows share a fingerprint and so a component. Rows without an
id take part but do not name a component; a component of only such rows has a
null id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskloom.llm import tables
from riskloom.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BITS = 64
HASH_SEED = 42
# Distinct fingerprints compared with each other in one go.
BUCKET_LIMIT = 1024


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of ``text``; words are runs between ASCII white space, with A-Z lower-cased."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(shingle), HASH_SEED) for shingle in shingles), "<u8")
    votes = sum(
        np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        for part in np.array_split(hashes, len(hashes) // 65_536 + 1)
    )
    return int.from_bytes(np.packbits(votes * 2 > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints of a text column as signed 64-bit integers."""

    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(value, shingle_words) for value in texts.to_pylist()], pa.int64())

    return F.arrow_udf(fingerprints, "long")(text.cast("string"))


def covering_masks(radius: int, level: int = 0) -> list[int]:
    """Bit masks such that any ``radius`` positions are all outside at least one of them.

    Each level deals the codes to the positions in another order.
    """
    codes = np.arange(BITS) % (2 ** (radius + 1) - 1) + 1
    codes = np.random.default_rng(level).permutation(codes).tolist()
    masks = (sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1)))
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def _bucket_links(radius: int) -> Column:
    """Links that join the members of a bucket as all pairs within the radius would."""

    def links(buckets: pa.Array) -> pa.Array:
        return pa.array([list(spanning_links(np.array(bucket, np.int64), radius)) for bucket in buckets.to_pylist()], kind)

    kind = pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64()}))
    return F.arrow_udf(links, "array<struct<a:bigint,b:bigint>>")


def spanning_links(members: np.ndarray, radius: int) -> Iterator[dict[str, int]]:
    """At most one link per member, joining the same groups as all links within the radius."""
    left = np.ones(len(members), bool)
    for start in range(len(members)):
        front = [start] if left[start] else []
        left[start] = False
        while front:
            member = members[front.pop()]
            near = np.flatnonzero(left & (np.bitwise_count((members ^ member).view(np.uint64)) <= radius))
            left[near] = False
            front.extend(near.tolist())
            yield from ({"a": int(member), "b": int(other)} for other in members[near])


def near_links(fingerprints: DataFrame, radius: int = MAX_DISTANCE, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    ``fingerprints`` holds each value of column ``fingerprint`` once.
    """
    spark = fingerprints.sparkSession
    open_rows = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    found = []
    for level in range(BITS):
        masks = F.explode(F.array(*(F.lit(mask).cast("long") for mask in covering_masks(radius, level))))
        dealt = open_rows.select("fingerprint", "mask", masks.alias("part"))
        dealt = dealt.select("fingerprint", F.col("mask").bitwiseOR(F.col("part")).alias("mask"))
        dealt = dealt.withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask"))).distinct()
        sizes = dealt.groupBy("mask", "bucket").agg(F.count("*").alias("members")).where("members > 1")
        shared = tables.materialize(spark, dealt.join(sizes, ["mask", "bucket"]), "simhash-buckets")
        small = shared.where(F.col("members") <= bucket_limit).groupBy("mask", "bucket")
        members = small.agg(F.collect_list("fingerprint").alias("fingerprints"))
        found.append(members.select(F.inline(_bucket_links(radius)("fingerprints"))))
        open_rows = shared.where(F.col("members") > bucket_limit).select("fingerprint", "mask")
        if open_rows.isEmpty():
            break
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_DISTANCE,
) -> DataFrame:
    """Each row's key, fingerprint and component: the smallest key reachable over near fingerprints."""
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle_words).alias("fingerprint"))
    rows = tables.materialize(spark, rows, "fingerprints")
    distinct = tables.materialize(spark, rows.groupBy("fingerprint").agg(F.min("key").alias("first")), "fingerprints")
    reached = connected_components(near_links(distinct, radius), "a", "b").withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(reached, "fingerprint", "left").withColumn("root", F.coalesce("component", "fingerprint"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component"))
    named = rooted.select("fingerprint", "root").join(firsts, "root").select("fingerprint", "component")
    return rows.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(tables.read(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
