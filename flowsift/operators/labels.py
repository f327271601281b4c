"""Map labels to attack families and derive ground truth for live flows from analyst verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit

from flowsift.functions.labels import attack_flag, clean_label
from flowsift.functions.values import has_usable_features
from flowsift.operators.dedup import first_row_per_key
from flowsift.operators.joins import broadcast_if_small, lookup_join

# Labels missing from the taxonomy are treated as attacks with this family name and code.
UNKNOWN_FAMILY, UNKNOWN_FAMILY_CODE = "Other", 1


def with_target(flows: DataFrame) -> DataFrame:
    """Filter to labelled flows and add the target ``y``: 0 for normal, 1 for attack."""
    return flows.filter(col("label").isNotNull()).withColumn("y", attack_flag())


def learnable(flows: DataFrame) -> DataFrame:
    """Return the flows eligible for training or evaluation: labelled, with all features valid."""
    return with_target(flows).filter(has_usable_features())


def with_attack_family(df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add ``clean_label``, ``known``, ``attack_family`` and ``family_code`` for each row's ``label``."""
    families = broadcast_if_small(
        taxonomy.select(col("label").alias("clean_label"), "family", "family_code")
    )
    joined = df.withColumn("clean_label", clean_label()).join(
        families, "clean_label", "left"
    )
    return joined.withColumns(
        {
            "known": col("family").isNotNull(),
            "attack_family": coalesce("family", lit(UNKNOWN_FAMILY)),
            "family_code": coalesce("family_code", lit(UNKNOWN_FAMILY_CODE)),
        }
    ).drop("family")


def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest labelled verdict for each flow as its ground truth, with the target ``y``."""
    return first_row_per_key(
        with_target(verdicts), ["flow_id"], [desc("labelled_at"), desc("verdict_id")]
    )


def with_ground_truth(
    predictions: DataFrame, ground_truth: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join predictions with ground truth (one row per flow), handling skew from repeatedly scored flows."""
    return lookup_join(
        predictions, ground_truth, ["flow_id"], how, spread_by=["prediction_id"]
    )
