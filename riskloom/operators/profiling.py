"""Exploratory statistics of the raw payments table, as tables.

Every statistic is an aggregation over the whole table. Exact quantiles do
not gather a column into one buffer: values are counted per distinct value
and the wanted order statistics are located with range-partitioned running
counts. Histograms and densities take their ranges from one global
aggregation (a few numbers) and then count in one grouped pass; empty bins
are generated, not joined from a driver-side list. Approximate variants use
Spark's sketches (KLL, frequent items, HyperLogLog) for single-pass,
bounded-memory answers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.ranking import totals_before
from riskloom.sources.payments import MONEY_COLUMNS, NUMERIC_COLUMNS, nan_to_null

# Categorical columns reported by their most frequent values.
CATEGORICAL_COLUMNS = ["CurrencyCode", "ProductCategory", "ChannelId", "PricingStrategy", "FraudResult"]

# Columns drawn as histograms, box plots and densities.
SPREAD_COLUMNS = ["Amount", "Value"]

HISTOGRAM_BINS = 50
DENSITY_POINTS = 200


def _clean(df: DataFrame) -> DataFrame:
    """NaN as missing in every floating column."""
    floats = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    return nan_to_null(df, floats)


def _long(df: DataFrame, columns: list[str], value_type: str = "double") -> DataFrame:
    """(column, value) rows for the given columns, nulls kept."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS {value_type.upper()})" for c in columns)
    return df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column, value)")


# ---------------------------------------------------------------------------
# Shape, preview, types, missing values
# ---------------------------------------------------------------------------

def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """First ``n`` rows in the given order (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


def _present(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if df.schema[name].dataType.typeName() in ("double", "float"):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def column_info(df: DataFrame) -> DataFrame:
    """Position, name, simple type and non-missing count of every column."""
    counts = df.agg(*[F.count_if(_present(df, c)).alias(f"n{i}") for i, c in enumerate(df.columns)])
    rows = ", ".join(
        f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}', n{i}" for i, f in enumerate(df.schema.fields)
    )
    return counts.selectExpr(f"stack({len(df.columns)}, {rows}) AS (position, column, type, non_null)").select(
        F.col("position").cast("int"), "column", "type", F.col("non_null").cast("bigint")
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Missing (null or NaN) count per column, only columns that have any."""
    counts = df.agg(*[F.count_if(~_present(df, c)).alias(f"n{i}") for i, c in enumerate(df.columns)])
    rows = ", ".join(f"'{c}', n{i}" for i, c in enumerate(df.columns))
    return (
        counts.selectExpr(f"stack({len(df.columns)}, {rows}) AS (column, missing)")
        .select("column", F.col("missing").cast("bigint"))
        .filter(F.col("missing") > 0)
    )


# ---------------------------------------------------------------------------
# Quantiles
# ---------------------------------------------------------------------------

def order_statistics(long: DataFrame, ranks: dict[str, list[int]], partitions: int) -> dict[tuple, float]:
    """Values at the requested 0-based ranks of each column's sorted non-null values.

    Only the rows holding a wanted rank reach the driver.
    """
    counts = long.filter(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("c"))
    keyed = counts.withColumn("_order", F.struct("column", "value"))
    ranked = totals_before(keyed, "_order", ["c"], partitions)
    starts = ranked.groupBy("column").agg(F.min("c_before").alias("_start"))
    local = ranked.join(F.broadcast(starts), "column").withColumn("below", F.col("c_before") - F.col("_start"))
    wanted = None
    for column, ks in ranks.items():
        if not ks:
            continue
        hit = (F.col("column") == F.lit(column)) & F.exists(
            F.array(*[F.lit(int(k)) for k in ks]),
            lambda k: (k >= F.col("below")) & (k < F.col("below") + F.col("c")),
        )
        wanted = hit if wanted is None else wanted | hit
    if wanted is None:
        return {}
    found = {}
    for r in local.filter(wanted).select("column", "value", "below", "c").collect():
        for k in ranks[r["column"]]:
            if r["below"] <= k < r["below"] + r["c"]:
                found[(r["column"], k)] = float(r["value"])
    return found


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """Linear-interpolation quantiles at position p(n-1), per column; None when empty."""
    long = _long(_clean(df), columns)
    n = {r["column"]: r["n"] for r in long.groupBy("column").agg(F.count("value").alias("n")).collect()}
    ranks = {}
    for c in columns:
        m = n.get(c, 0)
        ks = set()
        for p in probs:
            if m:
                pos = p * (m - 1)
                ks.update({math.floor(pos), math.ceil(pos)})
        ranks[c] = sorted(ks)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = order_statistics(long, ranks, parts)
    out = {}
    for c in columns:
        m = n.get(c, 0)
        vals = []
        for p in probs:
            if not m:
                vals.append(None)
                continue
            pos = p * (m - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            a, b = found[(c, lo)], found[(c, hi)]
            vals.append(a + (b - a) * (pos - lo))
        out[c] = vals
    return out


def describe_numeric(df: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per numeric column."""
    long = _long(_clean(df), columns)
    stats = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    spark = df.sparkSession
    quart = spark.createDataFrame(
        [(c, *q[c]) for c in columns], "column string, q25 double, q50 double, q75 double"
    )
    return stats.join(F.broadcast(quart), "column", "right").select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min", "q25", "q50", "q75", "max",
    )


# ---------------------------------------------------------------------------
# Debits and credits, histograms, densities
# ---------------------------------------------------------------------------

def _side() -> Column:
    a = F.col("Amount")
    return F.when(a > 0, F.lit("debit")).when(a < 0, F.lit("credit"))


def split_debit_credit(df: DataFrame) -> DataFrame:
    """Rows, total, min and max of Amount for debits and credits; both sides always present."""
    a = F.col("Amount")
    clean = _clean(df)
    aggs = []
    for side, cond in (("debit", a > 0), ("credit", a < 0)):
        aggs += [
            F.count_if(cond).alias(f"{side}_rows"),
            F.coalesce(F.sum(F.when(cond, a)), F.lit(0.0)).alias(f"{side}_total"),
            F.min(F.when(cond, a)).alias(f"{side}_min"),
            F.max(F.when(cond, a)).alias(f"{side}_max"),
        ]
    wide = clean.agg(*aggs)
    return wide.selectExpr(
        "stack(2, 'debit', debit_rows, debit_total, debit_min, debit_max, "
        "'credit', credit_rows, credit_total, credit_min, credit_max) AS (side, rows, total, min, max)"
    ).select("side", F.col("rows").cast("bigint"), "total", "min", "max")


def equal_width_histogram(values: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts in ``bins`` equal-width bins per series over its own range, empty bins included.

    ``values`` has (series, x) with no nulls. A zero range is widened by 0.5
    each way; the last bin also holds the maximum.
    """
    ranges = values.groupBy("series").agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"), F.count("x").alias("n"))
    ranges = ranges.select(
        "series",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    # One row per series: small by construction, so it is broadcast.
    bounds = F.broadcast(ranges)
    binned = values.join(bounds, "series").select(
        "series",
        F.least(F.floor((F.col("x") - F.col("lo")) / F.col("w")) + 1, F.lit(bins)).cast("int").alias("bin"),
    )
    counts = binned.groupBy("series", "bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = ranges.select("series", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["series", "bin"], "left").select(
        "series",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def amount_histogram(df: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    values = _clean(df).select(_side().alias("series"), F.col("Amount").alias("x")).filter(F.col("series").isNotNull())
    return equal_width_histogram(values, bins).withColumnRenamed("series", "side")


def value_log_histogram(df: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Bins equal in log10(Value) over positive values; edges reported in Value units."""
    values = _clean(df).filter(F.col("Value") > 0).select(F.lit("log_value").alias("series"),
                                                          F.log10("Value").alias("x"))
    h = equal_width_histogram(values, bins)
    return h.select("bin", F.pow(F.lit(10.0), "lower").alias("lower"), F.pow(F.lit(10.0), "upper").alias("upper"),
                    "rows")


def density_series(df: DataFrame) -> DataFrame:
    """(series, x): debit and credit amounts and log10 of positive Value."""
    clean = _clean(df)
    amounts = clean.select(_side().alias("series"), F.col("Amount").alias("x")).filter(F.col("series").isNotNull())
    logs = clean.filter(F.col("Value") > 0).select(F.lit("log_value").alias("series"), F.log10("Value").alias("x"))
    return amounts.unionByName(logs)


def _density_params(values: DataFrame, points: int) -> DataFrame:
    """Per series: n, bandwidth (Scott), and the evaluation grid; only series with n >= 2 and s > 0."""
    stats = values.groupBy("series").agg(
        F.count("x").alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi")
    ).filter((F.col("n") >= 2) & (F.col("s") > 0))
    return stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).withColumn(
        "step", (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    )


_SQRT_2PI = math.sqrt(2 * math.pi)


def _kernel_sum(weighted: DataFrame, params: DataFrame, points: int, point_range=None) -> DataFrame:
    """density at each grid point from (series, v, w) weighted centres."""
    joined = weighted.join(F.broadcast(params), "series")
    if point_range is None:
        pts = F.sequence(F.lit(1), F.lit(points))
    else:
        pts = point_range
    expanded = joined.select("series", "v", "w", "n", "h", "lo", "step", F.explode(pts).alias("point"))
    x = F.col("lo") + (F.col("point") - 1) * F.col("step")
    z = (x - F.col("v")) / F.col("h")
    contrib = F.col("w") * F.exp(-(z * z) / 2)
    summed = expanded.groupBy("series", "point").agg(F.sum(contrib).alias("k"))
    grid = params.select("series", "n", "h", "lo", "step", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    return grid.join(summed, ["series", "point"], "left").select(
        "series",
        F.col("point").cast("int").alias("point"),
        (F.col("lo") + (F.col("point") - 1) * F.col("step")).alias("x"),
        (F.coalesce(F.col("k"), F.lit(0.0)) / (F.col("n") * F.col("h") * F.lit(_SQRT_2PI))).alias("density"),
    )


def kernel_density(df: DataFrame, points: int = DENSITY_POINTS) -> DataFrame:
    """Exact Gaussian KDE (Scott's bandwidth) at ``points`` grid points per series.

    Equal values are combined first, then every distinct value contributes to
    every grid point, so cost is distinct values x points.
    """
    values = density_series(df)
    params = _density_params(values, points)
    weighted = values.groupBy("series", F.col("x").alias("v")).agg(F.count(F.lit(1)).cast("double").alias("w"))
    return _kernel_sum(weighted, params, points)


# Bin width as a share of the bandwidth for the approximate density; the
# midpoint rule then errs by about (width/h)^2/24 of the density.
APPROX_BIN_SHARE = 0.1
# Kernel mass beyond this many bandwidths is below double precision noise.
KERNEL_REACH = 9.0


def approx_kernel_density(df: DataFrame, points: int = DENSITY_POINTS) -> DataFrame:
    """KDE from values pre-binned to a tenth of the bandwidth, each bin touching only
    the grid points within reach of the kernel; cost is bins x nearby points."""
    values = density_series(df)
    params = _density_params(values, points)
    binned = (
        values.join(F.broadcast(params.select("series", "lo", "h")), "series")
        .withColumn("b", F.floor((F.col("x") - F.col("lo")) / (F.col("h") * APPROX_BIN_SHARE)))
        .groupBy("series", "b")
        .agg(F.count(F.lit(1)).cast("double").alias("w"), F.avg("x").alias("v"))
    )
    first = F.greatest(F.lit(1), F.ceil((F.col("v") - KERNEL_REACH * F.col("h") - F.col("lo")) / F.col("step")) + 1)
    last = F.least(F.lit(points), F.floor((F.col("v") + KERNEL_REACH * F.col("h") - F.col("lo")) / F.col("step")) + 1)
    reach = F.when(first <= last, F.sequence(first.cast("int"), last.cast("int"))).otherwise(
        F.array().cast("array<int>")
    )
    return _kernel_sum(binned.select("series", "v", "w"), params, points, reach)


# ---------------------------------------------------------------------------
# Categories, correlations, outliers
# ---------------------------------------------------------------------------

def top_categories(df: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS, k: int = 10) -> DataFrame:
    """Top ``k`` values per column as text (null as 'nan'), ties to the smaller value."""
    long = _long(df, columns, "string").withColumn("value", F.coalesce(F.col("value"), F.lit("nan")))
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("column").orderBy(F.col("rows").desc(), F.col("value"))
    return (
        counts.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= k)
        .select("column", "rank", "value", "rows")
    )


# Items tracked by the frequent-items sketch; its count error is about 3.5/size of all rows.
TOP_K_TRACKED = 10_000


def approx_top_categories(df: DataFrame, columns=("ProductCategory", "ChannelId"), k: int = 10) -> DataFrame:
    """Top ``k`` values per column from a frequent-items sketch, one pass, bounded memory."""
    long = _long(df, list(columns), "string").withColumn("value", F.coalesce(F.col("value"), F.lit("nan")))
    sketched = long.groupBy("column").agg(
        F.expr(f"approx_top_k(value, {k}, {TOP_K_TRACKED})").alias("top")
    )
    return sketched.select("column", F.posexplode("top").alias("pos", "item")).select(
        "column",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("item.item").alias("value"),
        F.col("item.count").cast("bigint").alias("rows"),
    )


def correlation_matrix(df: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Pearson r for every ordered pair over rows where both are present.

    Null with fewer than two such rows or a constant column; the diagonal is
    exactly 1 otherwise. One aggregation computes, per unordered pair, the
    co-moment and the two spreads over the pair's complete rows (``regr_*``
    skip rows where either side is null), and per column its spread.
    """
    clean = _clean(df).select(*[F.col(c).cast("double").alias(c) for c in columns])
    aggs = [F.var_pop(c).alias(f"v_{i}") for i, c in enumerate(columns)]
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j > i:
                aggs += [
                    F.regr_sxy(F.col(a), F.col(b)).alias(f"sxy_{i}_{j}"),
                    F.regr_syy(F.col(a), F.col(b)).alias(f"saa_{i}_{j}"),
                    F.regr_sxx(F.col(a), F.col(b)).alias(f"sbb_{i}_{j}"),
                ]
    wide = clean.agg(*aggs)
    cols = []
    for i in range(len(columns)):
        cols.append(F.when(F.col(f"v_{i}") > 0, F.lit(1.0)).alias(f"r_{i}_{i}"))
        for j in range(i + 1, len(columns)):
            sxy, saa, sbb = (F.col(f"{p}_{i}_{j}") for p in ("sxy", "saa", "sbb"))
            r = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(saa * sbb)))
            cols.append(F.when((saa > 0) & (sbb > 0), r).alias(f"r_{i}_{j}"))
    rs = wide.select(*cols)
    entries = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            lo, hi = min(i, j), max(i, j)
            entries.append(f"'{a}', '{b}', r_{lo}_{hi}")
    return rs.selectExpr(f"stack({len(entries)}, {', '.join(entries)}) AS (column_a, column_b, r)")


def strong_correlations(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    return correlation_matrix(df).filter(F.col("r").isNotNull() & (F.abs("r") >= threshold))


def _box_from_quartiles(df: DataFrame, quartiles: dict[str, tuple]) -> DataFrame:
    """Fences from given quartiles, then exact whiskers and outlier counts in one pass."""
    clean = _clean(df)
    aggs = []
    for c in SPREAD_COLUMNS:
        q1, q3 = quartiles[c]
        if q1 is None:
            lo_f = hi_f = None
        else:
            iqr = q3 - q1
            lo_f, hi_f = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        x = F.col(c)
        lo, hi = F.lit(lo_f).cast("double"), F.lit(hi_f).cast("double")
        aggs += [
            F.min(F.when(x >= lo, x)).alias(f"{c}_lw"),
            F.max(F.when(x <= hi, x)).alias(f"{c}_uw"),
            F.count_if((x < lo) | (x > hi)).alias(f"{c}_out"),
        ]
    wide = clean.agg(*aggs)
    rows = []
    for c in SPREAD_COLUMNS:
        q1, q3 = quartiles[c]
        iqr = None if q1 is None else q3 - q1
        lo_f = None if q1 is None else q1 - 1.5 * iqr
        hi_f = None if q1 is None else q3 + 1.5 * iqr
        rows.append(
            f"'{c}', {_sql_double(q1)}, {_sql_double(q3)}, {_sql_double(iqr)}, {_sql_double(lo_f)}, "
            f"{_sql_double(hi_f)}, {c}_lw, {c}_uw, {c}_out"
        )
    return wide.selectExpr(
        f"stack({len(rows)}, {', '.join(rows)}) AS "
        "(column, q1, q3, iqr, lower_fence, upper_fence, lower_whisker, upper_whisker, outliers)"
    ).withColumn("outliers", F.col("outliers").cast("bigint"))


def _sql_double(v) -> str:
    return "CAST(NULL AS DOUBLE)" if v is None else f"CAST({float(v)!r} AS DOUBLE)"


def box_outliers(df: DataFrame) -> DataFrame:
    """Exact quartiles, fences, whiskers and outlier counts of Amount and Value."""
    q = exact_quantiles(df, SPREAD_COLUMNS, [0.25, 0.75])
    return _box_from_quartiles(df, {c: tuple(q[c]) for c in SPREAD_COLUMNS})


# KLL sketch size; its normalised rank error is roughly 1.65 / k^0.9.
KLL_K = 4096


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float], k: int = KLL_K) -> DataFrame:
    """Quantiles from one KLL sketch per column: (column, q...) with values from the data."""
    long = _long(_clean(df), columns).filter(F.col("value").isNotNull())
    prob_array = F.array(*[F.lit(float(p)) for p in probs])
    sk = long.groupBy("column").agg(F.expr(f"kll_sketch_agg_double(value, {k})").alias("sk"))
    return sk.select("column", F.call_function("kll_sketch_get_quantile_double", F.col("sk"), prob_array).alias("q"))


def approx_quartiles(df: DataFrame, columns=SPREAD_COLUMNS) -> DataFrame:
    q = approx_quantiles(df, list(columns), [0.25, 0.5, 0.75])
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in columns], "column string")
    return names.join(q, "column", "left").select(
        "column", *[F.col("q").getItem(i).alias(n) for i, n in enumerate(["q25", "q50", "q75"])]
    )


# Larger KLL sketch for fences, whose quartiles must sit within 0.001 n in rank.
KLL_K_FENCES = 16384


def approx_box_outliers(df: DataFrame) -> DataFrame:
    """Fences from sketch quartiles; whiskers and outliers exact given those fences."""
    q = {r["column"]: (r["q"][0], r["q"][1])
         for r in approx_quantiles(df, SPREAD_COLUMNS, [0.25, 0.75], KLL_K_FENCES).collect()}
    return _box_from_quartiles(df, {c: q.get(c, (None, None)) for c in SPREAD_COLUMNS})


# Size exponent of the distinct-count sketch: exact up to 2^16 values, and a
# relative standard error of about 0.4% beyond.
DISTINCT_SKETCH_LG_K = 16


def approx_distinct(df: DataFrame, column: str = "CustomerId") -> DataFrame:
    """Distinct non-null values from a mergeable theta sketch, in one pass."""
    sketch = F.theta_sketch_agg(F.col(column), DISTINCT_SKETCH_LG_K)
    return df.agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("customers"))
