"""Supervised benchmark: one decision tree for all symbols that predicts the producer's label from trade features."""

import math
from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import as_utc
from tickloom.operators.features import feature_list, trade_features
from tickloom.schemas import METRIC_INPUT_FIELDS
from tickloom.session import cached, materialize

# Anomalies are rare, so the bins must be fine enough to isolate the top few percent of a feature.
TREE_SETTINGS = {"maxDepth": 4, "maxBins": 256, "minInstancesPerNode": 20, "seed": 42}

_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 2_000_000


def predict_label_probabilities(trades: DataFrame, train_before: datetime) -> DataFrame:
    """Train on trades before ``train_before`` and predict the anomaly probability of trades at or after it."""
    features = materialize(
        trade_features(
            trades.select("trade_id", *METRIC_INPUT_FIELDS, "is_anomaly")
        ).select(
            "trade_id",
            "symbol",
            "is_anomaly",
            feature_list().alias("features"),
            (F.col("trade_ts") < F.lit(as_utc(train_before))).alias("is_earlier"),
        )
    ).withColumn("features", array_to_vector("features"))
    train_set = features.filter("is_earlier AND is_anomaly IS NOT NULL").withColumn(
        "label", F.expr("double(is_anomaly)")
    )
    test_set = features.filter("NOT is_earlier")

    row_count, positive_rate = train_set.agg(
        F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))
    ).first()
    if 0 < positive_rate < 1:
        with cached(_repartition_deterministically(train_set, row_count)) as examples:
            tree = DecisionTreeClassifier(**TREE_SETTINGS).fit(examples)
        scored = tree.transform(test_set).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    else:
        scored = test_set.withColumn("probability", F.lit(positive_rate))
    return scored.select(
        "trade_id",
        "symbol",
        "is_anomaly",
        "probability",
        F.expr("probability >= 0.5 AS predicted"),
    )


def _repartition_deterministically(train_set: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort so that the layout depends only on the data.

    The tree samples its bin edges per partition, so this makes training reproducible.
    """
    num_partitions = max(_MIN_PARTITIONS, math.ceil(row_count / _ROWS_PER_PARTITION))
    return (
        train_set.repartition(num_partitions, "trade_id")
        .sortWithinPartitions("trade_id")
        .select("features", "label")
    )
