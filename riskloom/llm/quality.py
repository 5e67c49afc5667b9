"""A quality classifier that weighs each document against the site it comes from.

A small logistic model, fitted on labelled documents, reads the evidence in the
text itself: its mix of characters, its repetition, and words that mark
rejected documents. Sites add what is known about their other documents: the
mean score of a host is shrunk towards that of the corpus, and the mean of a
path towards that of its host, the more so the fewer documents there are. How
strongly is estimated from how much the sites differ (empirical Bayes). The
document's odds are then moved by the odds of its path.

Null, empty and wordless text is rejected without being scored. Null hosts and
paths are sites of their own. Repeated rows are judged alike; they count as
often as they occur in the means of their site. With no labels of both kinds
every document with words is kept.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.names import column
from riskloom.llm import tables

# Labelled documents that the text model is fitted on, at most; taken in the order of a hash of their id.
TRAINING_DOCUMENTS = 20_000
# Words that mark rejected documents: at most so many, each in so many of them, and so much likelier there.
MARKER_WORDS = 1000
MARKER_DOCUMENTS = 5
MARKER_ODDS = 20.0

# Kinds of bytes: 0 other letters (all of non-ASCII text), 1 capitals, 2 digits, 3 white space, 4 punctuation.
_KIND = np.array([
    3 if chr(b).isspace() and b < 128 else 2 if 48 <= b < 58 else 1 if 65 <= b < 91 else 0 if 97 <= b < 123 or b >= 128 else 4
    for b in range(256)
])


def words_of(text: str) -> list[str]:
    """Lower-case words without the punctuation around them."""
    return [word.strip(".,;:!?()[]\"'") for word in text.lower().split()]


def text_features(text: str, markers: frozenset[str]) -> list[float]:
    """What the text model sees of a document."""
    kinds = np.bincount(_KIND[np.frombuffer(text.encode(), np.uint8)], minlength=5)
    words = words_of(text)
    distinct = set(words)
    lines = text.split("\n")
    visible = max(1, kinds.sum() - kinds[3])
    return [
        *(kinds[[1, 2, 4]] / visible),
        np.log(len(distinct) + 1) / np.log(len(words) + 2),
        np.log(len(words) + 1),
        len(set(lines)) / len(lines),
        visible / max(1, len(words)),
        min(3, len(distinct & markers)),
    ]


@dataclass
class TextModel:
    """Weights of the features and of their squares, after scaling."""

    markers: frozenset[str] = frozenset()
    centre: np.ndarray = field(default_factory=lambda: np.zeros(8))
    spread: np.ndarray = field(default_factory=lambda: np.ones(8))
    weights: np.ndarray = field(default_factory=lambda: np.append(np.zeros(16), 9.0))

    def design(self, features: np.ndarray) -> np.ndarray:
        scaled = np.clip((features - self.centre) / self.spread, -6, 6)
        return np.column_stack([scaled, scaled * scaled, np.ones(len(scaled))])

    def fit(self, features: np.ndarray, good: np.ndarray, ridge: float = 0.01) -> TextModel:
        """Logistic regression by Newton steps."""
        self.centre, self.spread = features.mean(axis=0), features.std(axis=0) + 1e-9
        design = self.design(features)
        weights = np.zeros(design.shape[1])
        for _ in range(30):
            chance = 1 / (1 + np.exp(-design @ weights))
            gradient = design.T @ (good - chance) - ridge * len(good) / 100 * weights
            curvature = (design * (chance * (1 - chance))[:, None]).T @ design
            weights = weights + np.linalg.solve(curvature + np.eye(len(weights)) * (ridge * len(good) / 100 + 1e-6), gradient)
        self.weights = weights
        return self

    def log_odds(self, texts: list[str]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        features = np.array([text_features(text, self.markers) for text in texts], float)
        return np.clip(self.design(features) @ self.weights, -9, 9)


def marker_words(labelled: DataFrame) -> frozenset[str]:
    """Words that are much more frequent in rejected documents than in accepted ones."""

    def distinct(texts: pa.Array) -> pa.Array:
        return pa.array([list(set(words_of(text))) for text in texts.to_pylist()], pa.list_(pa.string()))

    sizes = labelled.agg(F.sum("good"), F.sum(1 - F.col("good"))).first()
    good, bad = (float(n or 0) + 1 for n in sizes)
    words = labelled.select("good", F.explode(F.arrow_udf(distinct, "array<string>")("text")).alias("word")).where("word != ''")
    counts = words.groupBy("word").agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
    odds = (F.col("bad") + 0.1) / bad / ((F.col("good") + 0.1) / good)
    found = counts.where((F.col("bad") >= MARKER_DOCUMENTS) & (odds >= MARKER_ODDS)).orderBy(F.desc(odds), "word")
    return frozenset(row["word"] for row in found.limit(MARKER_WORDS).collect())


def fit_text_model(documents: DataFrame, labels: DataFrame, good: Column) -> TextModel:
    """Fit the text model on at most ``TRAINING_DOCUMENTS`` labelled documents."""
    chosen = labels.select("doc_id", good.cast("int").alias("good")).where("doc_id is not null and good is not null")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).where(F.col("text").rlike(r"\S"))
    labelled = tables.materialize(documents.sparkSession, texts.join(F.broadcast(chosen), "doc_id"), "labelled-documents")
    model = TextModel(marker_words(labelled))

    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(text, model.markers) for text in texts.to_pylist()], pa.list_(pa.float64()))

    rows = labelled.select("good", F.arrow_udf(features, "array<double>")("text").alias("features")).collect()
    target = np.array([row["good"] for row in rows], float)
    if 0 < target.sum() < len(target):
        model.fit(np.array([row["features"] for row in rows]), target)
    return model


def logit(chance: Column) -> Column:
    return F.log(chance / (1 - chance))


def site_posteriors(scored: DataFrame, host: str, path: str, chance: str) -> DataFrame:
    """Each path's share of good documents, shrunk towards its host's and the corpus's: host, path, site, overall."""
    sums = [F.count("*").alias("n"), F.sum(chance).alias("good")]
    paths = tables.materialize(scored.sparkSession, scored.groupBy(host, path).agg(*sums), "sites")
    hosts = paths.groupBy(F.col(host).alias("_host")).agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    overall = (paths.agg(F.sum("good") / F.sum("n")).first()[0]) or 0.5
    overall = min(max(overall, 1e-6), 1 - 1e-6)

    def prior_documents(groups: DataFrame, n: str, good: str, towards: Column) -> float:
        """How many documents the prior is worth, from the spread of the groups beyond that of chance."""
        weight, gap = F.col(n), F.pow(F.col(good) / F.col(n) - towards, 2)
        row = groups.agg(F.sum(weight * gap), F.count("*"), F.sum(n)).first()
        spread, count, total = (float(value or 0) for value in row)
        chance_variance = overall * (1 - overall)
        between = max((spread - count * chance_variance) / total, 0) if total else 0
        return min(chance_variance / between, 1e6) if between > 0 else 1e6

    host_prior = prior_documents(hosts, "host_n", "host_good", F.lit(overall))
    hosts = hosts.withColumn("host_share", (F.col("host_good") + host_prior * overall) / (F.col("host_n") + host_prior))
    joined = paths.join(hosts, F.col(host).eqNullSafe(F.col("_host")))
    path_prior = prior_documents(joined, "n", "good", F.col("host_share"))
    share = (F.col("good") + path_prior * F.col("host_share")) / (F.col("n") + path_prior)
    return joined.select(F.col(host).alias("_host"), F.col(path).alias("_path"), share.alias("site_share"), F.lit(overall).alias("overall_share"))


def judge_documents(
    documents: DataFrame, labels: DataFrame, good: Column, host: str = "source", path: str = "lang", threshold: float = 0.5
) -> DataFrame:
    """Add text_quality, site_quality, quality (all between 0 and 1) and keep to the documents.

    Columns that the documents have of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(fit_text_model(documents, labels, good))

    def score(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        worded = [i for i, text in enumerate(values) if text and not text.isspace()]
        found: list[float | None] = [None] * len(values)
        for i, odds in zip(worded, shared.value.log_odds([values[i] for i in worded]).tolist()):
            found[i] = 1 / (1 + np.exp(-odds))
        return pa.array(found, pa.float64())

    kept = [name for name in documents.columns if name not in ("text_quality", "site_quality", "quality", "keep")]
    scored = documents.select(
        *[column(name).alias(f"own_{name}") for name in kept], column(host).alias("host"), column(path).alias("path"),
        F.arrow_udf(score, "double")(F.col("text").cast("string")).alias("text_quality"),
    )
    sites = site_posteriors(scored.select("host", "path", "text_quality").where("text_quality is not null"), "host", "path", "text_quality")
    joined = scored.join(sites, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")), "left")
    odds = logit(F.col("text_quality")) + logit(F.col("site_share")) - logit(F.col("overall_share"))
    quality = F.coalesce(1 / (1 + F.exp(-odds)), F.lit(0.0))
    return joined.select(
        *[column(f"own_{name}").alias(name) for name in kept],
        "text_quality",
        F.col("site_share").alias("site_quality"),
        quality.alias("quality"),
        (quality >= threshold).alias("keep"),
    )


# Worth training on: labelled as of good quality and not as abusive.
WANTED = "quality = 1 and coalesce(toxic, 0) = 0"


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document; good ones are labelled as of good quality and not toxic."""
    documents = tables.read(spark, tables_dir, "documents").select(*tables.DOCUMENT_COLUMNS)
    judged = judge_documents(documents, tables.read(spark, tables_dir, "labels"), F.expr(WANTED))
    return judged.select("doc_id", "source", "lang", "text_quality", "site_quality", "quality", "keep")
