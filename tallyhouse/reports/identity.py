"""Identity resolution: group the accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, trim

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.workspace import materialize

# Emails shared by many unrelated accounts: the empty string and the guest checkout default.
PLACEHOLDER_EMAILS = ("", "guest@checkout.example")


def resolve_identities(user_log: DataFrame) -> DataFrame:
    """Return each account with its `person_id` (its cluster's minimum id) and the cluster size.

    Accounts are in the same cluster if they ever shared an email address, directly or transitively.
    Each account is linked only to the minimum account id per email, which avoids all-pairs edges.
    """
    normalized_email = lower(trim("email")).alias("address")
    user_emails = materialize(
        user_log.select("user_id", normalized_email)
        .filter(~col("address").isin(*PLACEHOLDER_EMAILS))
        .distinct()
    )
    shared_emails = (
        user_emails.groupBy("address")
        .agg(F.min("user_id").alias("first_account"), count("*").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    edges = skew_join(
        user_emails, shared_emails, "address", spread_by="user_id", how="inner"
    )
    components = connected_components(edges.select("user_id", "first_account"))
    cluster_sizes = components.groupBy("root").agg((count("*") + 1).alias("accounts"))
    clusters = skew_join(
        components, cluster_sizes, "root", spread_by="node"
    ).unionByName(cluster_sizes.withColumn("node", col("root")))
    accounts = user_log.select("user_id").distinct()
    return accounts.join(
        clusters.withColumnRenamed("node", "user_id"), "user_id", "left"
    ).select(
        "user_id",
        coalesce("root", "user_id").alias("person_id"),
        coalesce("accounts", lit(1)).alias("accounts"),
    )
