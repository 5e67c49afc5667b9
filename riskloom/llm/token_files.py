"""Token ids of a corpus in a compact binary format that numpy decodes by table lookup.

Ids are renumbered by how often they occur in the corpus, so most take one
byte. A row of the written table is a block of whole documents with

* ``control``: two bits per id, its length in bytes less one, four ids to a
  byte from the lowest bits up;
* ``data``: the ids' bytes, the lowest first, one id after the other.

``lengths`` and ``doc_ids`` name the block's documents, and ``shard``,
``block`` and ``first`` (ids of the shard before the block) put the blocks in
order. The files are written by Spark's own writer, so a lost task leaves no
partial block. The ids by rank stand in a small table beside the blocks.

Every document ends with an end id; null text is empty and has just that.
Documents come in ascending order of their id, rows without an id first, and
rows that share an id in the order of their token bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import job_folder
from riskloom.llm import tables
from riskloom.llm.pretokens import piece_encoder, read_vocabulary

# Ids in a block, but for a single longer document. Parquet's writer gathers a
# hundred rows before it looks at their size, so rows have to be small.
BLOCK_IDS = 1 << 16

# For each control byte, the lengths of its four ids.
ID_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned integers below 2**32."""
    values = values.astype("<u4")
    extra = (values >> 8 > 0).astype(np.uint8) + (values >> 16 > 0) + (values >> 24 > 0)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    fours = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    fours[: len(values)] = extra
    control = fours.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    return np.bitwise_or.reduce(control, axis=1).astype(np.uint8).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` integers that ``pack`` wrote."""
    lengths = ID_LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(lengths) - lengths
    padded = np.frombuffer(data + bytes(3), np.uint8)
    values = padded[starts].astype("<u4")
    for byte in range(1, int(lengths.max(initial=1))):
        longer = np.flatnonzero(lengths > byte)
        values[longer] |= padded[starts[longer] + byte].astype("<u4") << np.uint32(8 * byte)
    return values


def encode_texts(documents: DataFrame, vocabulary_file: str, key: str, text: str, end_id: int) -> DataFrame:
    """Each row's key and its ids as packed 32-bit or, for small vocabularies, 16-bit integers."""
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = piece_encoder(shared.value)
        end = np.array(end_id, encoder.dtype).tobytes()
        for texts in batches:
            yield pa.array([encoder.encode(value or "") + end for value in texts.to_pylist()], pa.binary())
        encoder.release()

    return documents.select(F.col(key).alias("key"), F.arrow_udf(encode, "binary")(F.col(text).cast("string")).alias("ids"))


def ids_by_frequency(encoded: DataFrame, dtype: np.dtype) -> np.ndarray:
    """All ids that occur, the most frequent first, ties to the smaller id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                part = np.bincount(np.frombuffer(ids.as_buffer(), dtype), minlength=len(total))
                part[: len(total)] += total
                total = part
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": used, "occurrences": total[used]})

    counts = encoded.select("ids").mapInArrow(count, "id long, occurrences long").groupBy("id").agg(F.sum("occurrences").alias("n"))
    # One row per id of the vocabulary at most.
    return counts.orderBy(F.desc("n"), "id").select("id").toPandas()["id"].to_numpy(np.int64)


def write_token_files(
    documents: DataFrame,
    vocabulary_file: str,
    path: str,
    key: str = "doc_id",
    text: str = "text",
    end_id: int = 0,
) -> None:
    """Tokenise ``documents`` and write them under ``path`` in ascending order of ``key``."""
    spark = documents.sparkSession
    dtype = piece_encoder(read_vocabulary(vocabulary_file)).dtype
    encoded = tables.materialize(spark, encode_texts(documents, vocabulary_file, key, text, end_id), "token-ids")
    by_rank = ids_by_frequency(encoded, dtype)
    ranks = np.zeros(int(by_rank.max(initial=0)) + 1, "<u4")
    ranks[by_rank] = np.arange(len(by_rank))
    shared = spark.sparkContext.broadcast(ranks)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        keys, texts, waiting = [], [], 0

        def packed() -> pa.RecordBatch:
            ids = np.concatenate(texts)
            control, data = pack(shared.value[ids])
            row = [shard, block, first, keys, [len(text) for text in texts], control, data]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            schema = pa.schema([*places, ("doc_ids", pa.list_(batch.schema.field("key").type)), *contents])
            for doc, ids in zip(batch.column("key").to_pylist(), batch.column("ids")):
                ids = np.frombuffer(ids.as_py(), dtype)
                if texts and waiting + len(ids) > BLOCK_IDS:
                    yield packed()
                    block, first = block + 1, first + waiting
                    keys, texts, waiting = [], [], 0
                keys.append(doc)
                texts.append(ids)
                waiting += len(ids)
        if texts:
            yield packed()

    places = [("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64())]
    contents = [("lengths", pa.list_(pa.int64())), ("control", pa.binary()), ("data", pa.binary())]
    kind = encoded.schema["key"].dataType.simpleString()
    ordered = encoded.repartitionByRange("key").sortWithinPartitions("key", "ids")
    ordered.mapInArrow(
        blocks,
        f"shard int, block int, first long, doc_ids array<{kind}>, lengths array<bigint>, control binary, data binary",
    ).write.parquet(f"{path}/blocks")
    ranked = spark.createDataFrame([(int(i), int(r)) for r, i in enumerate(by_rank)], "id long, rank long")
    ranked.coalesce(1).write.parquet(f"{path}/ranks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it) and ids (packed 32-bit integers)."""
    blocks = spark.read.parquet(f"{path}/blocks")
    ends = blocks.groupBy("shard").agg(F.max(F.col("first") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)))
    # One row per written partition.
    shard_starts, total = {}, 0
    for shard, ids in sorted(map(tuple, ends.collect())):
        shard_starts[shard] = total
        total += ids
    by_rank = spark.read.parquet(f"{path}/ranks").orderBy("rank").select("id").toPandas()["id"].to_numpy("<u4")
    shared = spark.sparkContext.broadcast((shard_starts, by_rank))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, by_rank = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                lengths = row["lengths"].values.to_numpy()
                ids = by_rank[unpack(row["control"].as_py(), row["data"].as_py(), int(lengths.sum()))]
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": row["doc_ids"].values,
                    "start": starts[row["shard"].as_py()] + row["first"].as_py() + ends - lengths,
                    "ids": pa.array([ids[end - n : end].tobytes() for end, n in zip(ends, lengths)], pa.binary()),
                })

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(documents, f"doc_id {kind}, start long, ids binary")


def digests(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place, length and checksum, as read from the files."""
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids and read the files back."""
    path = job_folder(spark, "token-files")
    write_token_files(tables.read(spark, tables_dir, "documents"), tables.tokenizer_path("byte_bpe_50k.json"), path)
    return digests(spark, path)
