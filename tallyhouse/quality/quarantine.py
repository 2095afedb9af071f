"""Validate conversions and quarantine the invalid ones."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, size

from tallyhouse.datasets import CONVERSIONS, Dataset
from tallyhouse.functions.columns import matching_labels
from tallyhouse.operators.joins import skew_join
from tallyhouse.quality.checks import FOREIGN_KEYS
from tallyhouse.sources.files import Folder
from tallyhouse.sources.tables import overwrite_table
from tallyhouse.sources.workspace import materialize

# Anonymous buyers, conversions without a campaign and a revenue of zero are all valid.
REJECTION_REASONS = {
    "missing_timestamp": "timestamp IS NULL",
    "missing_revenue": "revenue IS NULL",
    "negative_revenue": "revenue < 0",
    "unknown_product": "in_products IS NULL",
    "unknown_user": "user_id IS NOT NULL AND in_users IS NULL",
    "unknown_campaign": "campaign_id IS NOT NULL AND in_campaigns IS NULL",
}


def with_rejection_reasons(
    conversions: DataFrame, dimensions: Mapping[Dataset, DataFrame]
) -> DataFrame:
    """Add a `reasons` array of failed rules; `dimensions` holds users, products and campaigns."""
    joined_df = conversions
    for dataset in FOREIGN_KEYS[CONVERSIONS]:
        parent_keys = (
            dimensions[dataset]
            .select(dataset.key, lit(True).alias(f"in_{dataset.name}"))
            .distinct()
        )
        joined_df = skew_join(
            joined_df,
            parent_keys,
            dataset.key,
            spread_by=CONVERSIONS.key,
            census=conversions,
        )
    reasons = matching_labels(
        {name: expr(rule) for name, rule in REJECTION_REASONS.items()}
    )
    return joined_df.select(*conversions.columns, reasons.alias("reasons"))


def quarantine(
    conversions: DataFrame, dimensions: Mapping[Dataset, DataFrame], folder: Folder
) -> DataFrame:
    """Write valid and invalid conversions to separate tables; return the quarantined rows."""
    validated_df = materialize(with_rejection_reasons(conversions, dimensions))
    is_valid = size("reasons") == 0
    overwrite_table(
        validated_df.filter(is_valid).drop("reasons"), folder / "clean_conversions"
    )
    return overwrite_table(
        validated_df.filter(~is_valid), folder / "quarantined_conversions"
    )
