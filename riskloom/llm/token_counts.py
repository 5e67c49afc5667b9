"""Token counts per document without tokenising every document.

Every distinct piece of text between word starts is tokenised once for the
whole corpus. The counts of the most frequent pieces go to all tasks as a
dictionary of fixed size; the other pieces of a document are joined to theirs
by the piece. Documents' sums never hold token ids.

Every row is a document of its own, also where keys are missing or shared;
null text is empty. Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm import tables
from riskloom.llm.pretokens import cut, piece_encoder, read_vocabulary

# Size of the dictionary of frequent pieces that every task holds.
FREQUENT_PIECES = 200_000
# Distinct pieces a task gathers before it hands on their frequencies.
PIECES_PER_FLUSH = 500_000
ROWS_PER_BATCH = 200_000


def piece_frequencies(documents: DataFrame, text: str = "text") -> DataFrame:
    """How often each distinct piece occurs in all documents: piece, occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, later = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            pieces = [*first, *(f" {piece}" for piece in later)]
            return pa.RecordBatch.from_pydict({"piece": pieces, "occurrences": [*first.values(), *later.values()]}, schema)

        for batch in batches:
            for value in batch.column("text").to_pylist():
                head, *rest = cut(value)
                first[head] += 1
                later.update(rest)
                if len(later) > PIECES_PER_FLUSH:
                    yield counted()
                    first.clear()
                    later.clear()
        yield counted()

    schema = pa.schema({"piece": pa.string(), "occurrences": pa.int64()})
    texts = documents.select(F.col(text).cast("string").alias("text")).where("text != ''")
    counted = texts.mapInArrow(count, "piece string, occurrences long").where("piece != ''")
    return counted.groupBy("piece").agg(F.sum("occurrences").alias("occurrences"))


def tokens_per_piece(pieces: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens of each piece."""
    shared = pieces.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("int")
    def n_tokens(piece: pd.Series) -> pd.Series:
        return pd.Series([len(ids) for ids in piece_encoder(shared.value).piece_ids(piece.tolist())], dtype="int32")

    return pieces.withColumn("n_tokens", n_tokens("piece"))


def most_frequent(pieces: DataFrame, limit: int) -> DataFrame:
    """The most frequent pieces, at most ``limit``; pieces of equal frequency are taken all or not at all.

    The least frequency is read off a table of frequencies, so that no task sends
    pieces that another task's outnumber.
    """
    # Few frequencies are distinct: their sum is at most that of all pieces.
    so_far = F.sum("pieces").over(Window.orderBy(F.desc("occurrences")))
    sizes = pieces.groupBy("occurrences").agg(F.count("*").alias("pieces")).withColumn("so_far", so_far)
    least = sizes.where(F.col("so_far") <= limit).agg(F.min("occurrences")).first()[0]
    return pieces.where(F.col("occurrences") >= F.lit(least))


def count_tokens(
    documents: DataFrame,
    vocabulary_file: str,
    key: str = "doc_id",
    text: str = "text",
    frequent_pieces: int = FREQUENT_PIECES,
) -> DataFrame:
    """The key, n_bytes (UTF-8) and n_tokens of every row."""
    spark = documents.sparkSession
    pieces = tables.materialize(
        spark, tokens_per_piece(piece_frequencies(documents, text), read_vocabulary(vocabulary_file)), "piece-tokens"
    )
    frequent = most_frequent(pieces, frequent_pieces).select("piece", "n_tokens")
    shared = spark.sparkContext.broadcast(dict(frequent.toPandas().itertuples(index=False)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {piece[1:]: n for piece, n in shared.value.items() if piece.startswith(" ")}
        for batch in batches:
            schema = pa.schema([batch.schema.field("key"), batch.schema.field("hash"), *counts])
            columns = [[] for _ in schema]

            def add(doc, digest, pieces, *values):
                for column, values in zip(columns, ([doc] * len(pieces), [digest] * len(pieces), pieces, *values)):
                    column.extend(values)

            for doc, digest, value in zip(*(batch.column(c).to_pylist() for c in ("key", "hash", "text"))):
                head, *rest = cut(value)
                found = list(map(known.get, rest))
                other = Counter(f" {piece}" for piece, n in zip(rest, found) if n is None) if None in found else {}
                # What the dictionary knows goes under a piece of the document's own, which no count is for.
                nothing = [0] * (len(other) + 1)
                add(doc, digest, [f"\0{doc}"], [0], [len(value.encode())], [sum(filter(None, found))], [1])
                add(doc, digest, [head, *other], [int(head != ""), *other.values()], nothing, nothing, nothing)
                if len(columns[0]) > ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
                    columns = [[] for _ in schema]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    counts = [pa.field("piece", pa.string()), *(pa.field(c, pa.int64()) for c in ("occurrences", "n_bytes", "known_tokens", "copies"))]
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    kind = rows.schema["key"].dataType.simpleString()
    parts = rows.mapInArrow(look_up, f"key {kind}, hash long, piece string, occurrences long, n_bytes long, known_tokens long, copies long")
    joined = parts.join(pieces.select("piece", "n_tokens"), "piece", "left")
    summed = joined.groupBy("key", "hash").agg(
        F.sum("copies").alias("copies"),
        F.sum("n_bytes").alias("n_bytes"),
        F.sum(F.col("known_tokens") + F.coalesce(F.col("occurrences") * F.col("n_tokens"), F.lit(0))).alias("n_tokens"),
    )
    # Equal rows were added up together and part again.
    each = summed.withColumn("copy", F.explode(F.expr("sequence(1, cast(copies as int))")))
    return each.select(F.col("key").alias(key), F.expr("n_bytes div copies").alias("n_bytes"), F.expr("n_tokens div copies").alias("n_tokens"))


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    counts = count_tokens(tables.read(spark, tables_dir, "documents"), tables.tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
