"""Validating and scoring JSON scoring requests.

A request body is valid when it is a JSON object whose ``features`` key holds
an object, possibly empty, whose values are JSON numbers or strings reading
as a decimal number. Parsing uses ``from_json`` into a map of strings, so a
single bad value marks its request invalid without nulling valid neighbours,
and an invalid request becomes an error row instead of stopping the job.
Everything is a per-row projection, identical for batch and streaming input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.names import column
from riskloom.operators.models import RiskModel, linear_probability

# A JSON number, or a string spelling one: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

REQUEST_KEY = ["request_id", "received_at"]

SCORE_COLUMNS = [
    "request_id", "received_at", "CustomerId", "model_used", "predicted_class",
    "high_risk_probability", "risk_status", "error",
]

HIGH_RISK = "High Risk"
LOW_RISK = "Low Risk"

MSG_NO_BODY = "request body is missing"
MSG_NOT_OBJECT = "body is not a JSON object with a 'features' object"
MSG_BAD_VALUE = "every feature value must be a number or a numeric string"


def _last_values(pairs: Column) -> Column:
    """The map without repeated names, each with its last value, as JSON readers take them."""
    names = F.map_keys(pairs)
    last = F.filter(F.map_entries(pairs), lambda pair, at: ~F.array_contains(F.slice(names, at + 2, F.size(names)), pair["key"]))
    # Comparing every name with those behind it is slow, and few bodies repeat one.
    return F.when(F.size(F.array_distinct(names)) == F.size(names), pairs).otherwise(F.map_from_entries(last))


def parse_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``feature_map`` (name -> double), ``valid``, ``error`` and ``features`` (count)."""
    # Read as the only element of an array, so that text after the object is an error too.
    listed = F.from_json(
        F.concat(F.lit("["), F.col(body), F.lit("]")),
        "array<struct<features:map<string,string>>>",
        {"allowSingleQuotes": "false"},
    )
    # A bracket in the text could close that array early, but not an object around the body.
    wrapped = F.from_json(
        F.concat(F.lit('{"body":'), F.col(body), F.lit("}")), "body struct<features:map<string,string>>", {"allowSingleQuotes": "false"}
    )
    whole = ~F.contains(F.col(body), F.lit("]")) | wrapped["body"]["features"].isNotNull()
    raw_map = F.when((F.size(listed) == 1) & whole, F.get(listed, F.lit(0)).getField("features"))
    bad_value = F.exists(F.map_values(raw_map), lambda v: v.isNull() | ~v.rlike(DECIMAL_TEXT))
    error = (
        F.when(F.col(body).isNull(), F.lit(MSG_NO_BODY))
        .when(raw_map.isNull(), F.lit(MSG_NOT_OBJECT))
        .when(bad_value, F.lit(MSG_BAD_VALUE))
    )
    parsed = requests.withColumn("_raw_map", raw_map).withColumn("error", error)
    return parsed.withColumns(
        {
            "valid": F.col("error").isNull(),
            "features": F.when(F.col("error").isNull(), F.size(F.array_distinct(F.map_keys("_raw_map")))).cast("int"),
            "feature_map": F.when(
                F.col("error").isNull(),
                F.transform_values(_last_values(F.col("_raw_map")), lambda k, v: v.try_cast("double")),
            ),
        }
    ).drop("_raw_map")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per (request_id, received_at); rows equal in both are copies."""
    return requests.dropDuplicates(REQUEST_KEY)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validity report per distinct request."""
    return parse_requests(distinct_requests(requests)).select(
        "request_id", "received_at", "valid", "error", "features"
    )


def feature_value(feature_map: Column, name: str) -> Column:
    """The map's number for an exact name, 0.0 when the name is absent."""
    return F.coalesce(F.try_element_at(feature_map, F.lit(name)), F.lit(0.0))


def align_features(parsed: DataFrame, features: list[str]) -> DataFrame:
    """Long form of valid requests: one row per model feature, in list order."""
    entries = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("feature"),
                     feature_value(F.col("feature_map"), name).alias("value"))
            for i, name in enumerate(features)
        ]
    )
    return (
        parsed.filter(F.col("valid"))
        .select("request_id", "received_at", F.explode(entries).alias("e"))
        .select("request_id", "received_at", F.col("e.position").cast("int").alias("position"),
                "e.feature", F.col("e.value").cast("double").alias("value"))
    )


def audit_features(parsed: DataFrame, table: DataFrame, key: str = "CustomerId") -> DataFrame:
    """Per feature name: how many valid requests send it, and how far it is from the customer's own value.

    ``table`` is the customers' feature table; its columns but the key are the model's features.
    """
    valid = parsed.where("valid").select(key, "feature_map")
    total = valid.count()
    expected = [name for name in table.columns if name != key]
    names = table.sparkSession.createDataFrame([(name,) for name in expected], "feature string").withColumn("in_model", F.lit(True))
    sent = valid.select(F.explode(F.map_keys("feature_map")).alias("feature")).groupBy("feature").agg(F.count("*").alias("sent"))
    own = table.select(key, F.array(*[column(name).cast("double") for name in expected]).alias("own"))
    values = F.array(*[
        F.struct(F.lit(name).alias("feature"), F.abs(feature_value(F.col("feature_map"), name) - F.col("own")[i]).alias("gap"))
        for i, name in enumerate(expected)
    ])
    gaps = valid.join(own, key).select(F.inline(values)).groupBy("feature")
    gaps = gaps.agg(F.count("gap").alias("compared"), F.avg("gap").alias("mean_difference"))
    count = F.coalesce("sent", F.lit(0))
    return names.join(sent, "feature", "full").join(gaps, "feature", "left").select(
        "feature", F.coalesce("in_model", F.lit(False)).alias("in_model"), count.alias("sent"), (total - count).alias("absent"),
        F.coalesce("compared", F.lit(0)).alias("compared"), "mean_difference",
    )


def risk_columns(model: RiskModel) -> list[Column]:
    """Response columns from ``probability``: name, class (p > 0.5), rounded p, status."""
    cls = (F.col("probability") > 0.5).cast("int")
    return [
        F.lit(model.name).alias("model_used"),
        cls.alias("predicted_class"),
        F.bround(F.col("probability"), 4).alias("high_risk_probability"),
        F.when(cls == 1, F.lit(HIGH_RISK)).otherwise(F.lit(LOW_RISK)).alias("risk_status"),
    ]


def score_requests(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Score every request; invalid ones keep an error and null score columns."""
    parsed = parse_requests(requests)
    wide = parsed.select(
        "*", *[feature_value(F.col("feature_map"), name).alias(f"__x{i}") for i, name in enumerate(model.features)]
    )
    renamed = RiskModel(model.name, model.kind, [f"__x{i}" for i in range(len(model.features))], model.model,
                        model.params)
    if model.kind == "scorecard":
        m = model.model
        scored = wide.withColumn(
            "probability",
            linear_probability(renamed.features, m.getOrDefault(m.weights), m.getOrDefault(m.intercept)),
        )
    else:
        scored = renamed.score(wide)
    ok = F.col("error").isNull()
    names = ["model_used", "predicted_class", "high_risk_probability", "risk_status"]
    return scored.select(
        "request_id", "received_at", "CustomerId",
        *[F.when(ok, expr).alias(name) for expr, name in zip(risk_columns(model), names)],
        "error",
    )


def score_rows(rows: DataFrame, model: RiskModel, key: str = "CustomerId", keep: list[str] | None = None) -> DataFrame:
    """Score feature rows (one column per model feature; nulls count as 0.0).

    ``keep`` names input columns passed through next to the key.
    """
    scored = model.score(rows)
    return scored.select(key, *(keep or []), *risk_columns(model))
