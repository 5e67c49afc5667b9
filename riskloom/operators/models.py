"""Risk models: fitting, scoring and saving with their feature lists.

* ``LinearScorecard`` is a logistic scorecard with given weights; scoring is
  column arithmetic, so it runs inside whole-stage code generation.
* ``fit_logistic`` fits MLlib logistic regression to the objective
  0.5 * |w|^2 + C * sum(log-loss), the intercept unpenalised, by passing
  ``regParam = 1 / (C * n)`` for the ``n`` rows of that fit.
* ``fit_boosted_trees`` fits MLlib gradient-boosted trees with logistic loss.
* ``RiskModel`` ties a fitted model to its name and ordered feature list and
  saves or loads all three together.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel, keyword_only
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_SEED, sized_partitions
from riskloom.functions.names import column
from riskloom.operators.logistic import fit_folds
from riskloom.operators.metrics import roc_auc
from riskloom.sources.tables import MissingTableError

# Penalties searched when tuning logistic regression, in preference order for ties.
DEFAULT_C_GRID = (0.01, 0.1, 1.0, 10.0)

# How far, relative to its objective, a fold fit used only to compare penalties
# may be from its optimum before the last step.
TUNING_TOL = 1e-6

# Boosted-tree settings: 100 trees, depth 6, learning rate 0.3, as in common
# gradient-boosting defaults. Leaves need at least 4 rows, the count form of a
# minimum hessian weight of 1 under logistic loss (each row weighs at most
# 0.25), and features are cut into 256 histogram bins. Without the leaf floor
# MLlib's trees memorise small training sets and rank hold-out rows poorly.
BOOSTED_TREES = {"maxIter": 100, "maxDepth": 6, "stepSize": 0.3, "minInstancesPerNode": 4, "maxBins": 256}


def linear_probability(features: list[str], weights: list[float], intercept: float) -> Column:
    """1 / (1 + exp(-(b + w.x))) with absent (null) features counted as 0."""
    margin = F.lit(float(intercept))
    for name, w in zip(features, weights):
        margin = margin + F.lit(float(w)) * F.coalesce(column(name).cast("double"), F.lit(0.0))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


class LinearScorecard(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Logistic scorecard with fixed weights; adds ``probability`` and ``prediction``."""

    featureNames = Param(Params._dummy(), "featureNames", "ordered feature names", TypeConverters.toListString)
    weights = Param(Params._dummy(), "weights", "one weight per feature", TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "intercept", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, featureNames=None, weights=None, intercept=None):
        super().__init__()
        self._setDefault(intercept=0.0)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def probability(self) -> Column:
        return linear_probability(
            self.getOrDefault(self.featureNames), self.getOrDefault(self.weights), self.getOrDefault(self.intercept)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        p = self.probability()
        return dataset.withColumn("probability", p).withColumn(
            "prediction", (F.col("probability") > 0.5).cast("int")
        )


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """Feature vector for MLlib, absent values counted as 0."""
    filled = df.withColumns({f"__f{i}": F.coalesce(column(c).cast("double"), F.lit(0.0))
                             for i, c in enumerate(features)})
    vec = VectorAssembler(inputCols=[f"__f{i}" for i in range(len(features))], outputCol=out)
    return vec.transform(filled).drop(*[f"__f{i}" for i in range(len(features))])


# Kinds of saved model and the classes that load them.
_KINDS = {
    "scorecard": LinearScorecard,
    "logistic_regression": LogisticRegressionModel,
    "boosted_trees": GBTClassificationModel,
}


@dataclass
class RiskModel:
    """A fitted model with the name it reports and its ordered feature list."""

    name: str
    kind: str
    features: list[str]
    model: object
    params: str = ""

    def score(self, df: DataFrame) -> DataFrame:
        """Adds ``probability`` (of class 1, unrounded) and ``prediction`` (p > 0.5)."""
        if self.kind == "scorecard":
            return self.model.transform(df).withColumn("prediction", F.col("prediction").cast("int"))
        vec = assemble(df, self.features, "__features")
        scored = self.model.setFeaturesCol("__features").setProbabilityCol("__prob") \
            .setPredictionCol("__pred").setRawPredictionCol("__raw").transform(vec)
        p = vector_to_array(F.col("__prob")).getItem(1)
        return scored.withColumn("probability", p).withColumn(
            "prediction", (F.col("probability") > 0.5).cast("int")
        ).drop("__features", "__prob", "__pred", "__raw")

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/model")
        meta = json.dumps({"name": self.name, "kind": self.kind, "features": self.features, "params": self.params})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "RiskModel":
        """Load a saved model; a missing or damaged copy fails with a clear message."""
        try:
            rows = spark.read.text(f"{path}/meta").collect()
            meta = json.loads(rows[0][0])
            model = _KINDS[meta["kind"]].load(f"{path}/model")
        except Exception as err:
            raise MissingTableError(f"no loadable risk model at {path}: {err.__class__.__name__}") from err
        return RiskModel(meta["name"], meta["kind"], list(meta["features"]), model, meta.get("params", ""))


def scorecard(name: str, features: list[str], weights: list[float], intercept: float) -> RiskModel:
    return RiskModel(name, "scorecard", list(features),
                     LinearScorecard(featureNames=list(features), weights=list(weights), intercept=intercept),
                     f"weights={list(weights)}, intercept={intercept}")


# ---------------------------------------------------------------------------
# Fitting
# ---------------------------------------------------------------------------

def fit_logistic(train: DataFrame, features: list[str], label: str = "is_high_risk", C: float = 1.0,
                 rows: int | None = None, tol: float = 1e-8, max_iter: int = 1000) -> RiskModel:
    """L2 logistic regression minimising 0.5 |w|^2 + C * total log-loss."""
    n = rows if rows is not None else train.count()
    if n == 0:
        raise ValueError("cannot fit logistic regression on no rows")
    data = assemble(train, features).select("features", F.col(label).cast("double").alias("label"))
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=1.0 / (C * n), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial",
    )
    model = lr.fit(data)
    return RiskModel("logistic_regression", "logistic_regression", list(features), model, f"C={C}, penalty=l2")


def logistic_terms(spark: SparkSession, model: RiskModel) -> DataFrame:
    """One row per coefficient and the intercept."""
    m = model.model
    rows = [(f, float(w)) for f, w in zip(model.features, m.coefficients.toArray())]
    rows.append(("intercept", float(m.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def _fold_models(data: DataFrame, features: list[str], label: str, fits: list[tuple[float, int]]) -> list[RiskModel]:
    """A scorecard for each (C, left-out fold), fitted on the other folds."""
    counts = data.groupBy("fold").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("high")).collect()
    cards, open_fits = {}, []
    for c, k in fits:
        rows = sum(r["rows"] for r in counts if r["fold"] != k)
        high = sum(r["high"] for r in counts if r["fold"] != k)
        if rows == 0:
            raise ValueError("cannot fit logistic regression on no rows")
        if 0 < high < rows:
            open_fits.append((c, k))
        else:
            # With one class only, that class is certain.
            cards[c, k] = [0.0] * len(features) + [math.inf if high else -math.inf]
    if open_fits:
        cards.update(zip(open_fits, fit_folds(data, features, label, open_fits, TUNING_TOL)))
    return [scorecard("logistic_regression", features, list(cards[fit][:-1]), float(cards[fit][-1])) for fit in fits]


def tune_logistic(folded: DataFrame, features: list[str], label: str = "is_high_risk",
                  grid=DEFAULT_C_GRID, folds: int = 3) -> tuple[DataFrame, float]:
    """Mean held-out ROC-AUC per C over the folds; returns (table, chosen C).

    ``folded`` carries a ``fold`` column. All fits share their passes over the rows.
    """
    spark = folded.sparkSession
    persisted = folded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        data = sized_partitions(persisted, persisted.count())
        fits = [(float(c), k) for c in grid for k in range(folds)]
        held_out = reduce(DataFrame.unionByName, [
            model.score(data.filter(F.col("fold") == k)).select(F.lit(c).alias("C"), "fold", label, "probability")
            for (c, k), model in zip(fits, _fold_models(data, features, label, fits))
        ])
        # All fits are judged together, so ranking the scores takes one job and not one per fit.
        found = {(r["C"], r["fold"]): r["roc_auc"] for r in roc_auc(held_out, label, "probability", ["C", "fold"]).collect()}
    finally:
        persisted.unpersist()
    means = []
    for c in grid:
        aucs = [found.get((float(c), k)) for k in range(folds)]
        means.append((float(c), None if any(a is None for a in aucs) else sum(aucs) / len(aucs)))
    best = None
    for c, m in means:
        if m is not None and (best is None or m > best[1]):
            best = (c, m)
    chosen = best[0] if best else float(grid[0])
    table = spark.createDataFrame([(c, m, c == chosen) for c, m in means], "C double, mean_auc double, chosen boolean")
    return table, chosen


def fit_boosted_trees(train: DataFrame, features: list[str], label: str = "is_high_risk",
                      seed: int = DEFAULT_SEED, **overrides) -> RiskModel:
    """Gradient-boosted trees with logistic loss (MLlib)."""
    settings = {**BOOSTED_TREES, **overrides}
    data = assemble(train, features).select("features", F.col(label).cast("double").alias("label"))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Finding a row's node anew is cheaper in shallow trees than keeping it between levels.
        gbt = GBTClassifier(featuresCol="features", labelCol="label", lossType="logistic", seed=seed,
                            cacheNodeIds=False, checkpointInterval=10, **settings)
        model = gbt.fit(data)
    finally:
        data.unpersist()
    params = ", ".join(f"{k}={v}" for k, v in settings.items())
    return RiskModel("boosted_trees", "boosted_trees", list(features), model, f"{params}, loss=logistic")


def feature_arrays(df: DataFrame, features: list[str], key: str = "CustomerId",
                   label: str = "is_high_risk") -> DataFrame:
    """Key, the feature columns as one array in the given order, and the label."""
    return df.select(
        key,
        F.array(*[column(c).cast("double") for c in features]).alias("features"),
        F.col(label).cast("int").alias("label"),
    )
