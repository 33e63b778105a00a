"""Evaluation of the detection rules against the publisher's labels and against each other."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.zscores import exceeds_z_threshold
from tickloom.operators.alerts import is_high_volume
from tickloom.operators.detection import attach_model_params, is_pattern_anomaly
from tickloom.operators.forest import score_forward_and_backward, score_isolation_forest
from tickloom.schemas import BASELINE_FIELDS

CANDIDATE_Z_LIMITS = tuple(Decimal(step) * Decimal("0.5") for step in range(2, 13))


def detector_label_agreement(trades: DataFrame, models: DataFrame) -> DataFrame:
    """Compute a confusion matrix, precision and recall per symbol and rule. Unlabelled trades only affect features."""
    scored = score_isolation_forest(trades, models)
    rules = {
        "pattern": is_pattern_anomaly(),
        "price": exceeds_z_threshold("price"),
        "volume": exceeds_z_threshold("volume"),
        "any": is_pattern_anomaly()
        | exceeds_z_threshold("price")
        | exceeds_z_threshold("volume"),
        "high_volume": is_high_volume(),
    }
    # Pre-aggregate by combination of outcomes, so the unpivot expands a few counts rather than every trade.
    outcome_counts = scored.groupBy(
        "symbol",
        "is_anomaly",
        *[condition.alias(name) for name, condition in rules.items()]
    ).count()
    predicted = F.col("fired")
    actual = F.col("is_anomaly")
    confusion_conditions = {
        "true_pos": predicted & actual,
        "false_pos": predicted & ~actual,
        "false_neg": ~predicted & actual,
        "true_neg": ~predicted & ~actual,
    }
    true_positives = F.col("true_pos")
    return (
        outcome_counts.unpivot(
            ["symbol", "is_anomaly", "count"], list(rules), "test_name", "fired"
        )
        .groupBy("symbol", "test_name")
        .agg(
            *[
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in confusion_conditions.items()
            ]
        )
        .withColumn(
            "precision_rate",
            F.try_divide(true_positives, true_positives + F.col("false_pos")),
        )
        .withColumn(
            "recall_rate",
            F.try_divide(true_positives, true_positives + F.col("false_neg")),
        )
    )


def zscore_threshold_sweep(
    trades: DataFrame,
    models: DataFrame,
    z_thresholds: Sequence[Decimal] = CANDIDATE_Z_LIMITS,
) -> DataFrame:
    """Count flagged and missed trades at each z-score threshold, for the price rule, the volume rule and either.

    Trades are bucketed by how many of the sorted thresholds they exceed, so one small histogram covers the sweep.
    """
    thresholds = sorted(z_thresholds)
    exceeded_counts = [
        sum(
            exceeds_z_threshold(measure, float(threshold)).cast("int")
            for threshold in thresholds
        ).alias(measure)
        for measure in ("price", "volume")
    ]
    histogram = (
        attach_model_params(
            trades.select("symbol", "price", "volume", "is_anomaly"),
            models,
            *BASELINE_FIELDS
        )
        .groupBy(*exceeded_counts)
        .agg(F.count("*").alias("trades"), F.count_if("is_anomaly").alias("labelled"))
    )
    # A zero-count bucket keeps every threshold and rule in the result when no trade has a model.
    empty_bucket = trades.sparkSession.range(1).select(
        *[F.lit(0).alias(name) for name in histogram.columns]
    )
    is_flagged = F.col("exceeded") > F.col("place")
    return (
        histogram.unionByName(empty_bucket)
        .withColumn("either", F.greatest("price", "volume"))
        .unpivot(
            ["trades", "labelled"],
            ["price", "volume", "either"],
            "test_name",
            "exceeded",
        )
        .select("*", F.posexplode(F.lit(thresholds)).alias("place", "z_limit"))
        .groupBy("z_limit", "test_name")
        .agg(
            F.sum(F.when(is_flagged, F.col("trades")).otherwise(0)).alias("flagged"),
            F.sum(F.when(is_flagged, F.col("labelled")).otherwise(0)).alias(
                "flagged_labelled"
            ),
            F.sum(F.when(is_flagged, 0).otherwise(F.col("labelled"))).alias(
                "missed_labelled"
            ),
        )
    )


def scoring_order_impact(trades: DataFrame, models: DataFrame) -> DataFrame:
    """Compare the forest's predictions per symbol when features are computed oldest first versus newest first."""
    scored = score_forward_and_backward(trades, models)
    forward_flagged = F.col("forward_score") < F.col("threshold")
    backward_flagged = F.col("backward_score") < F.col("threshold")
    return scored.groupBy("symbol").agg(
        F.count("*").alias("trade_count"),
        F.count_if(forward_flagged & backward_flagged).alias("both_flagged"),
        F.count_if(forward_flagged & ~backward_flagged).alias("forward_only"),
        F.count_if(~forward_flagged & backward_flagged).alias("backward_only"),
        F.avg(F.abs(F.col("forward_score") - F.col("backward_score"))).alias(
            "mean_score_gap"
        ),
    )
