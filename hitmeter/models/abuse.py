"""Client abuse scoring with a classifier trained on operator review labels."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmeter.functions.ticks import DAY_MS, HOUR_MS, floor_to
from hitmeter.operators.request_log import deduplicate_requests
from hitmeter.settings import DEFAULT_WINDOW_MS

NIGHT_ENDS_MS = 6 * HOUR_MS
REGULARIZATION = 0.02
FEATURES = (
    "volume",
    "hours",
    "pace",
    "peak_requests",
    "peak_hits",
    "cost",
    "night_share",
    "sites",
    "groups",
    "addresses",
    "routes_at_once",
)


def build_client_features(request_log: DataFrame) -> DataFrame:
    """Build per-client features for request volume, rate, cost and origin.

    Uses the collectors' arrival times, since a client controls its event times. Counts are
    log-transformed so that a few high-volume clients do not dominate the fit.
    """
    route_cols = ("site", "request_group", "source_addr")
    cost = F.greatest("hits", F.lit(0)).cast("double")
    route_usage = (
        deduplicate_requests(
            request_log.dropna(subset="client"),
            "client",
            *route_cols,
            "hits",
            "arrival_ms",
        )
        .groupBy(
            "client",
            floor_to("arrival_ms", DEFAULT_WINDOW_MS).alias("slot_ms"),
            *route_cols,
        )
        .agg(F.count("*").alias("requests"), F.sum(cost).alias("hits"))
    )
    overall_features = route_usage.groupBy("client").agg(
        F.log(F.sum("requests")).alias("volume"),
        F.log1p(F.sum("hits") / F.sum("requests")).alias("cost"),
        F.log1p(F.count_distinct("site")).alias("sites"),
        F.log1p(F.count_distinct("request_group")).alias("groups"),
        F.log1p(F.count_distinct("source_addr")).alias("addresses"),
        F.log1p(F.count_distinct(floor_to("slot_ms", HOUR_MS))).alias("hours"),
    )
    is_night = F.pmod("slot_ms", F.lit(DAY_MS)) < NIGHT_ENDS_MS
    slot_features = (
        route_usage.groupBy("client", "slot_ms")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("hits").alias("hits"),
            F.count("*").alias("routes"),
        )
        .groupBy("client")
        .agg(
            F.log(F.avg("requests")).alias("pace"),
            F.log(F.max("requests")).alias("peak_requests"),
            F.log1p(F.max("hits")).alias("peak_hits"),
            F.avg(is_night.cast("int")).alias("night_share"),
            F.log(F.avg("routes")).alias("routes_at_once"),
        )
    )
    return slot_features.join(overall_features, "client")


def with_labels(
    clients: DataFrame, reviews: DataFrame, test_start_ms: int
) -> DataFrame:
    """Add each client's latest non-null verdict as `label`, and assign its `data_split`.

    The split is `train` for verdicts before `test_start_ms`, `test` for the remaining verdicts,
    and `unlabelled` for clients without one.
    """
    latest_verdicts = (
        reviews.dropna(subset="abusive")
        .groupBy("client")
        .agg(F.max(F.struct("reviewed_at", "review_id", "abusive")).alias("verdict"))
    )
    data_split = (
        F.when(F.isnull("verdict"), "unlabelled")
        .when(F.unix_millis("verdict.reviewed_at") < test_start_ms, "train")
        .otherwise("test")
    )
    return (
        clients.join(latest_verdicts, "client", "left")
        .withColumns({"data_split": data_split, "label": F.col("verdict.abusive")})
        .drop("verdict")
    )


def train(clients: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on the `train` split and save it to `model_path`.

    If either class is missing, fall back to a constant model that scores every client with the
    Laplace-smoothed abuse rate.
    """
    train_df = clients.filter(F.col("data_split") == "train").select(
        *FEATURES, F.col("label").cast("double").alias("target")
    )
    total_count, abusive_count = train_df.agg(
        F.count("*"), F.count_if(F.col("target") == 1)
    ).first()
    if 0 < abusive_count < total_count:
        stages = [
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(labelCol="target", regParam=REGULARIZATION),
        ]
    else:
        base_rate = (abusive_count + 1) / (total_count + 2)
        stages = [
            SQLTransformer(
                statement=f"SELECT *, double({base_rate}) AS score FROM __THIS__"
            )
        ]
    Pipeline(stages=stages).fit(train_df).save(model_path)


def score(clients: DataFrame, model_path: str) -> DataFrame:
    """Add each client's abuse `score`, from 0 to 1, using the model saved at `model_path`."""
    scored_df = PipelineModel.load(model_path).transform(clients)
    if "score" not in scored_df.columns:
        scored_df = scored_df.withColumn("score", vector_to_array("probability")[1])
    return scored_df.select(*clients.columns, "score")


def evaluate(scored_df: DataFrame) -> DataFrame:
    """Return one row of metrics for the `test` split: client counts, Brier score and ROC AUC."""
    test_df = scored_df.filter(F.col("data_split") == "test").select(
        "score", F.col("label").cast("double")
    )
    summary = test_df.agg(
        F.count("*").alias("test_clients"),
        F.count_if(F.col("label") == 1).alias("abusive_clients"),
        F.avg((F.col("score") - F.col("label")) ** 2).alias("brier_score"),
    )
    total_count, abusive_count, _ = summary.first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(test_df) if 0 < abusive_count < total_count else None
    return summary.withColumn("area_under_roc", F.lit(auc).cast("double"))
