"""Linking near-duplicate vectors of the same label, exactly.

Vectors are compared in tiles: blocks of a label meet in pairs, each pair in a
task of its own. A tile multiplies the vectors' int8 codes. The rounding error
of every vector is known, so the product gives proven bounds of each cosine.
Only pairs whose bounds enclose the threshold are worked out again from the
full vectors, in double precision.

A tile returns how many links each vector has and a spanning forest of them, so
its output grows with the vectors and not with their pairs. Equal vectors of a
label are compared once and counted as often as they occur.

Only vectors of the same length are compared. Vectors without a label, null,
empty or zero vectors and those that hold null or non-finite values link with
nothing. Repeated rows are vectors of their own. A component is named by its
smallest id; rows without an id only name it if they are alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import tables
from riskloom.llm.components import connected_components

SIMILARITY = 0.93
# Vectors in a block at most, and values in a block of long vectors.
BLOCK_ROWS = 4096
BLOCK_VALUES = 1 << 20
# Rows of a tile multiplied at a time.
STRIPE_ROWS = 512
# Products of codes this long are still whole numbers in single precision.
SINGLE_PRECISION_LENGTH = (1 << 24) // 127**2


def usable(vector: Column) -> Column:
    """True for vectors that have a direction."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of unit vectors, the step of each vector's codes and the length of its rounding error."""
    steps = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / steps[:, None])
    return codes.astype(np.int8), steps, np.linalg.norm(units - codes * steps[:, None], axis=1)


def join_links(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the ends of all links the smallest root that they reach, in place."""
    while True:
        low = np.minimum(roots[a], roots[b])
        if (roots[a] == low).all() and (roots[b] == low).all():
            return
        np.minimum.at(roots, roots[a], low)
        np.minimum.at(roots, roots[b], low)
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def read_block(rows: pa.Array) -> dict:
    """A block's vectors at length 1 and their codes, and how many copies each stands for."""
    vectors = rows.field("vector")
    units = directions(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1))
    codes, steps, errors = quantise(units)
    return {"units": units, "codes": codes, "steps": steps, "errors": errors, "copies": rows.field("copies").to_numpy()}


def tile_links(left: dict, right: dict, similarity: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Links per vector and the root of each, for the vectors of ``left`` followed by those of ``right``.

    Both are blocks from ``read_block``, the ``same`` one or different ones.
    """
    n_left, n_right = len(left["codes"]), len(right["codes"])
    shift = 0 if same else n_left
    links, roots = np.zeros(shift + n_right, np.int64), np.arange(shift + n_right)
    exact = np.float32 if left["codes"].shape[1] <= SINGLE_PRECISION_LENGTH else np.float64
    right_codes = right["codes"].astype(exact).T
    # The cosine differs from the codes' product by at most e + f + e f, for errors e and f.
    widest = (1 + left["errors"].max()) * (1 + right["errors"].max()) - 1
    for start in range(0, n_left, STRIPE_ROWS):
        stripe = slice(start, start + STRIPE_ROWS)
        # Single precision is off by less than a millionth here.
        near = left["codes"][stripe].astype(exact) @ right_codes
        near *= left["steps"][stripe, None].astype(exact)
        near *= right["steps"].astype(exact)
        a, b = np.nonzero(near >= similarity - widest - 1e-5)
        near, a = near[a, b], a + start
        if same:
            near, a, b = near[a < b], a[a < b], b[a < b]
        bound = (1 + left["errors"][a]) * (1 + right["errors"][b]) - 1 + 1e-5
        linked = near - bound >= similarity
        open_pairs = np.flatnonzero(~linked & (near + bound >= similarity))
        for some in np.array_split(open_pairs, len(open_pairs) * left["codes"].shape[1] // BLOCK_VALUES + 1):
            cosines = np.einsum("ij,ij->i", left["units"][a[some]], right["units"][b[some]])
            linked[some] = cosines >= similarity
        a, b = a[linked], b[linked]
        links += np.bincount(a, right["copies"][b], len(links)).astype(np.int64)
        links += np.bincount(b + shift, left["copies"][a], len(links)).astype(np.int64)
        join_links(roots, a, b + shift)
    return links, roots


def link_vectors(
    vectors: DataFrame, similarity: float = SIMILARITY, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """One row per vector: its id, the number of vectors linked to it and the smallest id that links reach.

    Vectors of equal label link if their cosine is at least ``similarity``, which has to be above 0.
    """
    both = [F.col(label), F.col(vector)]
    # Two hashes of 64 bits tell vectors apart.
    digest = F.struct(F.xxhash64(*both).alias("first"), F.xxhash64(F.lit(1), *both).alias("second"))
    rows = vectors.select(
        F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"),
        F.when(F.col(label).isNotNull() & usable(F.col(vector)), digest).alias("digest"),
    )
    node = F.struct(F.min(F.struct(F.col("id").isNull(), "id")).alias("name"), "digest").alias("node")
    different = rows.where("digest is not null").groupBy("label", "digest").agg(
        node, F.count("*").alias("copies"), F.any_value("vector").alias("vector")
    )
    different = tables.materialize(vectors.sparkSession, different, "different-vectors")

    kind = ["label", F.size("vector").alias("length")]
    sizes = different.groupBy(*kind).agg(F.count("*").alias("n"))
    block_rows = F.least(F.lit(BLOCK_ROWS), F.greatest(F.lit(1), F.floor(F.lit(BLOCK_VALUES) / F.col("length"))))
    sizes = sizes.select("label", "length", F.ceil(F.col("n") / block_rows).alias("blocks"))
    placed = different.withColumn("length", F.size("vector")).join(sizes, ["label", "length"])
    block = F.pmod(F.col("digest.first"), F.col("blocks")).alias("block")
    blocks = placed.groupBy("label", "length", "blocks", block).agg(F.collect_list(F.struct("node", "copies", "vector")).alias("rows"))
    # A block goes to the tiles it shares with every block, itself included.
    tiles = blocks.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tiles = tiles.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(tile: pa.Table) -> pa.Table:
        members = [cell.values for cell in tile.column("rows")]
        same = tile.column("low")[0] == tile.column("high")[0]
        nodes = pa.concat_arrays([rows.field("node") for rows in members])
        linked = links = roots = np.zeros(0, np.int64)
        # A tile is idle if one of its blocks has no vectors.
        if same or len(members) == 2:
            sides = [read_block(rows) for rows in members]
            links, roots = tile_links(sides[0], sides[-1], similarity, same)
            linked = np.flatnonzero(links)
        return pa.table({"node": nodes.take(pa.array(linked)), "links": links[linked], "root": nodes.take(pa.array(roots[linked]))})

    kind = different.schema["node"].dataType.simpleString()
    found = tiles.select("low", "high", "label", "length", "rows").groupBy("label", "length", "low", "high")
    found = tables.materialize(vectors.sparkSession, found.applyInArrow(compare, f"node {kind}, links long, root {kind}"), "vector-links")

    components = connected_components(found, "node", "root")
    none = F.lit(0).cast("long").alias("links")
    facts = (
        different.where("copies > 1").select("node", (F.col("copies") - 1).alias("links"), F.col("node").alias("component"))
        .union(found.select("node", "links", "node"))
        .union(components.select("node", none, "component"))
    )
    facts = facts.groupBy("node.digest").agg(F.sum("links").alias("links"), F.min("component.name.id").alias("component"))
    return rows.join(facts, "digest", "left").select(
        F.col("id").alias(key), F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings; the first vector of each component is kept."""
    linked = link_vectors(tables.read(spark, tables_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
