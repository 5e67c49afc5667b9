"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

Each table projects vectors on a few Gaussian directions and cuts the
projections into cells of fixed width. A query visits its own cell and then
neighbouring ones, in the order in which they are likely to hold its
neighbours, judged by how close its projections lie to the cell borders. The
vectors of all visited cells are scored exactly and the best are kept.

Inner products become distances by one more coordinate that brings all vectors
of similar length to that of the longest of them. Where few vectors have a
similar length, every query meets them all. Queries that find too few
neighbours visit more cells, and those that still do meet all vectors. Vectors that are null, empty, zero or hold null
or non-finite components take no part, and vectors only meet others of their
own dimension. A query never finds its own id; rows repeated under one id
count once.

Of identical vectors, only as many as a result can hold are indexed, those of
the smallest ids, as no other can reach a result. Crowded cells are split into blocks of
bounded size on both sides, so no task holds a whole cell.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.config import DEFAULT_SEED
from riskloom.llm import tables

# Recall on near-random 64-dimensional unit vectors is 0.95 and more with these.
TABLES = 3
DIRECTIONS = 4
CELL_WIDTH = 2.0
PROBES = 24
# Lengths that differ by less than this many octaves are similar.
LENGTH_OCTAVES = 0.25
# So few vectors of similar length are not dealt to cells.
FEW_VECTORS = 1024
# Vectors and queries compared in one go.
BLOCK_ROWS = 8192


def probe_order(directions: int, probes: int) -> list[list[int]]:
    """Which borders to cross in each probe, as ranks of the query's distances to its cell's borders.

    Probes come in ascending order of the expected sum of squared distances;
    ranks ``i`` and ``2 * directions - 1 - i`` are the two borders of one direction.
    """
    k, last = directions, 2 * directions - 1
    near = [(j * (j + 1)) / (4 * (k + 1) * (k + 2)) for j in range(1, k + 1)]
    far = [1 - j / (k + 1) + j * (j + 1) / (4 * (k + 1) * (k + 2)) for j in range(k, 0, -1)]
    cost, found, waiting = near + far, [[]], [(near[0], [0])]
    while waiting and len(found) < probes:
        total, crossed = heapq.heappop(waiting)
        if not any(last - rank in crossed for rank in crossed):
            found.append(crossed)
        top = crossed[-1]
        if top < last:
            heapq.heappush(waiting, (total - cost[top] + cost[top + 1], [*crossed[:-1], top + 1]))
            heapq.heappush(waiting, (total + cost[top + 1], [*crossed, top + 1]))
    return found


class StableHash:
    """The cells of vectors of one dimension in every table."""

    def __init__(self, dimension: int, seed: int):
        random = np.random.default_rng([seed, dimension])
        self.axes = random.normal(size=(TABLES, dimension + 1, DIRECTIONS))
        self.shifts = random.uniform(0, CELL_WIDTH, (TABLES, DIRECTIONS))
        self.names = random.integers(1, 1 << 62, (TABLES, DIRECTIONS))
        self.offsets = random.integers(1, 1 << 62, TABLES)

    def cells(self, points: np.ndarray, probes: int) -> np.ndarray:
        """Names of the ``probes`` likeliest cells per table, one row of names per point."""
        found = []
        for axes, shift, names, offset in zip(self.axes, self.shifts, self.names, self.offsets):
            place = (points @ axes + shift) / CELL_WIDTH
            home = np.floor(place).astype(np.int64)
            inside = place - home
            borders = np.argsort(np.concatenate([inside, 1 - inside], axis=1), axis=1)
            for crossed in probe_order(DIRECTIONS, probes):
                name = home @ names + offset
                for rank in crossed:
                    border = borders[:, rank]
                    name += np.where(border < DIRECTIONS, -1, 1) * names[border % DIRECTIONS]
                found.append(name)
        return np.stack(found, axis=1)


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one dimension as the rows of a matrix of doubles."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def cell_names(vector: Column, longest: Column, probes: int, seed: int) -> Column:
    """The likeliest cells of vectors scaled by ``longest``, the greatest length of those like them."""

    def names(vectors: pa.Array, longest: pa.Array) -> pa.Array:
        rows: list[list[int]] = [[]] * len(vectors)
        lengths, scale = np.asarray(vectors.value_lengths()), np.asarray(longest)
        for dimension in np.unique(lengths):
            at = np.flatnonzero(lengths == dimension)
            points = matrix(vectors.take(pa.array(at))) / scale[at, None]
            last = np.sqrt(np.maximum(0, 1 - (points * points).sum(axis=1)))
            for i, cells in zip(at, StableHash(int(dimension), seed).cells(np.column_stack([points, last]), probes).tolist()):
                rows[i] = cells
        return pa.array(rows, pa.list_(pa.int64()))

    return F.arrow_udf(names, "array<bigint>")(vector, longest)


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Id, vector, length and dimension of the rows that can take part, one per key."""
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    rows = rows.groupBy("id").agg(F.max("vector").alias("vector"))
    return rows.withColumns({"length": F.greatest(length, F.lit(1e-150)), "dimension": F.size("vector")})


def best_in_block(neighbours: int):
    """Top neighbours of every query of a block among the vectors of the block."""

    def best(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        points, ids = matrix(vectors["vector"]), vectors["id"].to_numpy()
        order = np.argsort(ids)
        points, ids = points[order], ids[order]
        found, near, scores = [], [], []
        for start in range(0, len(queries), 256):
            part = queries.slice(start, 256)
            asked = matrix(part["vector"])
            rough = asked @ points.T
            for query, own, row in zip(asked, part["id"].to_pylist(), rough):
                row[ids == own] = -np.inf
                count = min(neighbours, len(row))
                floor = np.partition(row, -count)[-count]
                # The rough product may order equal scores differently, so near ties are scored again.
                slack = 1e-9 * (1 + abs(floor)) if np.isfinite(floor) else 0
                at = np.flatnonzero((row >= floor - slack) & np.isfinite(row))
                exact = (points[at] * query).sum(axis=1)
                top = np.lexsort((ids[at], -exact))[:neighbours]
                found.append(np.full(len(top), own))
                near.append(ids[at][top])
                scores.append(exact[top])
        columns = [np.concatenate(column) if column else [] for column in (found, near, scores)]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names)

    names = ["query_id", "vec_id", "score"]
    return best


def nearest(
    queries: DataFrame,
    vectors: DataFrame,
    neighbours: int,
    key: str = "vec_id",
    vector: str = "embedding",
    probes: int = PROBES,
    block_rows: int = BLOCK_ROWS,
    few: int = FEW_VECTORS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """For each query its neighbours with the largest inner product: query_id, rank, vec_id, score."""
    spark = vectors.sparkSession
    points = tables.materialize(spark, usable(vectors, key, vector), "vectors")
    copies = Window.partitionBy("vector").orderBy("id")
    indexed = points.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= neighbours + 1)
    indexed = indexed.withColumn("band", F.floor(F.log2("length") / LENGTH_OCTAVES))
    bands = indexed.groupBy("dimension", "band").agg(F.max("length").alias("longest"), F.count("*").alias("members"))
    bands = tables.materialize(spark, bands.coalesce(1), "length-bands")
    # All vectors of a dimension that are in no cell of their own; names of cells are large numbers.
    everywhere = F.array(-F.col("dimension").cast("long"))
    sparse, dense = (indexed.join(bands.where(size), ["dimension", "band"]) for size in (f"members <= {few}", f"members > {few}"))
    filed = dense.select("id", "vector", F.explode(cell_names(F.col("vector"), F.col("longest"), 1, seed)).alias("cell"))
    filed = tables.materialize(spark, filed.union(sparse.select("id", "vector", F.explode(everywhere))), "filed-vectors")

    asked = tables.materialize(spark, usable(queries, key, vector), "queries")
    cells = F.concat(cell_names(F.col("vector"), F.col("length"), probes, seed), everywhere)
    found = tables.materialize(spark, best_in_cells(asked, cells, filed, neighbours, block_rows), "neighbours")
    more = F.concat(cell_names(F.col("vector"), F.col("length"), 3**DIRECTIONS, seed), everywhere)
    whole = indexed.select("id", "vector", F.explode(everywhere).alias("cell"))
    # Where no vector is in a cell of its own, queries have met all vectors already.
    left = asked.join(bands.where(f"members > {few}").select("dimension").distinct(), "dimension", "left_semi")
    for cells, vectors_met in ((more, filed), (everywhere, whole)):
        complete = found.where(F.col("rank") == neighbours).select(F.col("query_id").alias("id"))
        left = tables.materialize(spark, left.join(complete, "id", "left_anti"), "open-queries")
        if left.isEmpty():
            break
        again = best_in_cells(left, cells, vectors_met, neighbours, block_rows)
        others = found.join(left.select(F.col("id").alias("query_id")), "query_id", "left_anti")
        found = tables.materialize(spark, others.unionByName(again), "neighbours")
    return found


def best_in_cells(asked: DataFrame, visited: Column, filed: DataFrame, neighbours: int, block_rows: int) -> DataFrame:
    """The best neighbours of each query among the vectors filed in the cells that it visits."""
    asked = tables.materialize(asked.sparkSession, asked.select("id", "vector", F.explode(visited).alias("cell")), "probes")
    # How many blocks each cell's vectors and its visitors are split into.
    blocks = F.ceil(F.count("*") / block_rows).cast("int")
    cells = filed.groupBy("cell").agg(blocks.alias("vector_blocks")).join(asked.groupBy("cell").agg(blocks.alias("query_blocks")), "cell")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        rows = rows.join(cells, "cell").withColumn(own, F.pmod(F.xxhash64("id"), own).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    block = ["cell", "vector_blocks", "query_blocks"]
    met = (
        dealt(asked, "query_blocks", "vector_blocks").groupBy(*block)
        .cogroup(dealt(filed, "vector_blocks", "query_blocks").groupBy(*block))
        .applyInArrow(best_in_block(neighbours), "query_id long, vec_id long, score double")
    )
    merged = met.repartition("query_id").dropDuplicates(["query_id", "vec_id"])
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = merged.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    embeddings = tables.read(spark, tables_dir, "embeddings")
    return nearest(embeddings.where("vec_id % 20 = 0"), embeddings, 20)
