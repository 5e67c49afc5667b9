"""From raw documents to token files: the corpus preparation run, stage by stage.

Every stage takes the documents that the one before it kept, and its result is
written as Parquet under the shared checkpoint folder before the next begins,
so a failed run loses one stage at most. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import job_folder
from riskloom.llm import decontamination, mixing, quality, simhash, tables, token_files


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    docs = docs.select(*tables.DOCUMENT_COLUMNS)
    judged = quality.judge_documents(docs, tables.read(spark, sf_dir, "labels"), F.expr(quality.WANTED))
    return judged.where("keep").select(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that of the smallest id, then of the smallest hash.

    Rows without an id come last, so they stay only in groups without any id.
    """
    docs = docs.select(*tables.DOCUMENT_COLUMNS)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text", "lang", "source", "n_chars").alias("hash"))
    placed = docs.withColumn("place", place)
    kept = simhash.near_duplicates(placed, key="place").where("component = place").select("place.*").distinct()
    kept = kept.select(F.col("doc_id").alias("kept_id"), F.col("hash").alias("kept_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("place.hash") == F.col("kept_hash"))
    return placed.join(kept, same).dropDuplicates(["doc_id", "kept_hash"]).select(*docs.columns)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    docs = docs.select(*tables.DOCUMENT_COLUMNS)
    found = decontamination.find_benchmark_text(docs, tables.read(spark, sf_dir, "benchmark"))
    return found.where("benchmark_text.n_hit = 0").select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut or repeat each source's text to its share of the mix."""
    mixed = mixing.mixed_documents(docs.select(*tables.DOCUMENT_COLUMNS))
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and list, from the files, where each document lies in them."""
    path = job_folder(spark, "token-files")
    token_files.write_token_files(docs, tables.tokenizer_path("byte_bpe_50k.json"), path)
    return token_files.digests(spark, path)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_near_duplicate),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_to_targets),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.materialize(spark, stage(spark, docs, sf_dir), name)
    return docs
