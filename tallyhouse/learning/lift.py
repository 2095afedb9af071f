"""Estimate each campaign's incremental conversions using coarsened exact matching.

A *unit* is a (known user, month) pair, for each month with ads from the user's signup onward. Units
are stratified by month, segment, and bucketed counts of prior purchases, prior touches and other
campaigns seen that month. Units exposed to a campaign are compared with unexposed units in the same
stratum. Since an ad cannot cause earlier conversions, both groups count only conversions from the
exposed unit's first touch to month end, regardless of the campaign recorded at checkout.

The estimate is observational: any targeting bias not captured by these covariates counts as lift.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tallyhouse.attribution.journeys import (
    select_touches,
    filter_attributable_conversions,
)
from tallyhouse.functions.columns import coalesce_zero, all_not_null
from tallyhouse.functions.ids import with_packed_ids, with_unpacked_ids
from tallyhouse.functions.ratios import safe_divide
from tallyhouse.functions.times import month_of
from tallyhouse.operators.joins import grid_join, skew_join, union_by_name
from tallyhouse.operators.running import with_running_aggregates
from tallyhouse.sources.workspace import materialize

_UNIT_KEYS = ["user_id", "month"]
_CELL_KEYS = ["campaign", "stratum"]

# Units whose sale and campaign counts both exceed this are heavy and skip the sale-campaign join.
MANY = 64


def estimate_incremental_lift(
    events: DataFrame, conversions: DataFrame, campaigns: DataFrame, users: DataFrame
) -> DataFrame:
    """Compare each campaign's matched conversions with those expected without the campaign.

    Controls are never enumerated; their totals are the stratum totals minus the exposed units'.
    `lift` is incremental conversions divided by expected conversions. `standard_error` is the
    standard error of the incremental conversions under the null hypothesis of no effect.
    """
    exposures = materialize(
        with_packed_ids(select_touches(events), "campaign_id", "user_id")
        .groupBy("campaign_id", "user_id", month_of("timestamp").alias("month"))
        .agg(F.count("*").alias("touches"), F.min("timestamp").alias("timestamp"))
    )
    # Ids are wide, so campaigns, units and sales get surrogate keys, materialized to stay stable.
    surrogate_key = monotonically_increasing_id()
    sales = filter_attributable_conversions(conversions).select(
        "user_id", "timestamp", surrogate_key.alias("sale")
    )
    sales = materialize(
        with_packed_ids(sales, "user_id").withColumn("month", month_of("timestamp"))
    )
    units = _build_stratified_units(exposures, sales, with_packed_ids(users, "user_id"))
    units = materialize(units.withColumn("unit", surrogate_key))
    campaign_keys = materialize(
        exposures.select("campaign_id").distinct().withColumn("campaign", surrogate_key)
    )
    keyed_exposures = skew_join(
        exposures, campaign_keys, "campaign_id", spread_by=_UNIT_KEYS, how="inner"
    )
    unit_events = skew_join(
        union_by_name([keyed_exposures, sales]).select(
            *_UNIT_KEYS, "timestamp", "campaign", "sale"
        ),
        units,
        _UNIT_KEYS,
        spread_by=["campaign", "sale"],
        how="inner",
        census=union_by_name([exposures, sales]),
    )
    unit_events = materialize(unit_events.drop(*_UNIT_KEYS))
    bought = unit_events.filter(all_not_null("sale")).select(
        "sale", "unit", "stratum", "timestamp"
    )
    touched = unit_events.filter(all_not_null("campaign"))
    controls = materialize(_aggregate_controls(units, touched))
    cells = _aggregate_cells(touched, bought)

    def sum_matched(value: Column) -> Column:
        return coalesce_zero(F.sum(when(col("controls") > 0, value)))

    expected = safe_divide("of_controls", "controls")
    variance = (
        expected * coalesce_zero("dispersion") * (1 + safe_divide("units", "controls"))
    )
    effects = (
        cells.join(controls, _CELL_KEYS, "left")
        .groupBy("campaign")
        .agg(
            F.sum("units").alias("exposed_units"),
            sum_matched(col("units")).alias("matched_units"),
            sum_matched(col("own")).alias("conversions"),
            sum_matched(expected).alias("expected_conversions"),
            sum_matched(col("own") - expected).alias("incremental_conversions"),
            sqrt(sum_matched(variance)).alias("standard_error"),
        )
        .withColumn(
            "lift", safe_divide("incremental_conversions", "expected_conversions")
        )
    )
    campaign_details = campaigns.selectExpr(
        "campaign_id", "name AS campaign_name", "channel"
    )
    effects = with_unpacked_ids(
        campaign_keys.join(effects, "campaign").drop("campaign"), "campaign_id"
    )
    return campaign_details.join(effects, "campaign_id", "right")


def _aggregate_cells(touched: DataFrame, bought: DataFrame) -> DataFrame:
    """Count exposed `units`, their `own` later sales and control sales per campaign and stratum.

    An exposed unit is matched in the stratum it would have without the campaign, and its sales are
    excluded from the control sales. Excluded sales are replicated once per campaign of the unit,
    except for heavy units, whose sale count is looked up for each unit matched in their cells.
    """
    columns = ["campaign", "unit", "timestamp", "stratum_without_one AS stratum"]
    buyers = touched.filter("conversions > 0")
    exposed = touched.selectExpr(*columns)
    lookups = [buyers.selectExpr(*columns, "true AS is_own")]
    if not (heavy_units := buyers.filter("is_heavy")).isEmpty():
        heavy_units = materialize(
            heavy_units.selectExpr(*_CELL_KEYS, "unit", "false AS is_own")
        )
        exposure_times = exposed.drop("unit")
        lookups.append(
            skew_join(
                exposure_times,
                heavy_units,
                _CELL_KEYS,
                spread_by="timestamp",
                how="inner",
            )
        )
    sales_by_unit = _with_later_sales(
        union_by_name(lookups), bought, ["unit"], "later"
    ).selectExpr(
        *_CELL_KEYS, "IF(is_own, later, 0) AS own", "IF(is_own, 0, later) AS of_barred"
    )
    light_units = buyers.filter("NOT is_heavy").select("campaign", "unit")
    excluded_sales = grid_join(
        bought, light_units, ["unit"], spread_by=("sale", "campaign")
    )
    exposed = _with_later_sales(exposed, bought, ["stratum"], "of_stratum")
    exposed = _with_later_sales(exposed, excluded_sales, _CELL_KEYS, "of_barred")
    return (
        union_by_name([exposed, sales_by_unit.filter("own + of_barred > 0")])
        .groupBy(*_CELL_KEYS)
        .agg(
            F.count("of_stratum").alias("units"),
            coalesce_zero(F.sum("own")).alias("own"),
            (F.sum("of_stratum") - F.sum("of_barred")).alias("of_controls"),
        )
    )


def _build_stratified_units(
    exposures: DataFrame, sales: DataFrame, users: DataFrame
) -> DataFrame:
    """Return each unit's `conversions`, its `stratum`, and its stratum with one fewer campaign."""
    months = explode(exposures.agg(collect_set("month")).scalar()).alias("month")
    user_months = users.select("user_id", "segment", "signup_date", months).filter(
        col("signup_date").isNull() | (month_of("signup_date") <= col("month"))
    )
    monthly = (
        union_by_name(
            [user_months.withColumn("is_member", lit(True)), exposures, sales]
        )
        .groupBy("user_id", "month")
        .agg(
            F.max("is_member").alias("is_member"),
            F.max(when(col("is_member"), xxhash64("segment"))).alias("segment"),
            F.count("campaign_id").alias("campaigns"),
            F.sum("touches").alias("touches"),
            F.count("sale").alias("conversions"),
        )
    )
    prior_months = (
        Window.partitionBy("user_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def hash_stratum(campaigns: Column) -> Column:
        counts = [
            F.sum("conversions").over(prior_months),
            F.sum("touches").over(prior_months),
            campaigns,
        ]
        return xxhash64("month", "segment", *map(_log2_bucket, counts))

    campaign_count = col("campaigns")
    strata = {
        "stratum": hash_stratum(campaign_count),
        "stratum_without_one": hash_stratum(campaign_count - 1),
    }
    units = monthly.withColumns(strata).filter("is_member")
    is_heavy = (least("conversions", "campaigns") > MANY).alias("is_heavy")
    return units.select("user_id", "month", "conversions", is_heavy, *strata)


def _log2_bucket(count: Column) -> Column:
    """Bucket a count on a log2 scale: 0, 1, 2-3, 4-7 and so on."""
    return ceil(log2(coalesce_zero(count) + 1))


def _aggregate_controls(units: DataFrame, touched: DataFrame) -> DataFrame:
    """Return the control count and conversion variance-to-mean ratio per campaign and stratum."""
    powers = {f"power{n}": F.pow("conversions", n) for n in range(3)}
    sums = [F.sum(name).alias(name) for name in powers]
    by_stratum = units.withColumns(powers).groupBy("stratum")
    stratum_totals = materialize(by_stratum.agg(struct(*sums).alias("all")))
    comparison_cells = touched.selectExpr("campaign", "stratum_without_one AS stratum")
    exposed_totals = materialize(
        union_by_name([touched.withColumns(powers), comparison_cells])
        .groupBy(*_CELL_KEYS)
        .agg(*sums)
    )
    count, total, sum_squares = (
        col("all")[name] - coalesce_zero(name) for name in powers
    )
    dispersion = greatest(
        safe_divide(sum_squares, total) - safe_divide(total, count), lit(0)
    )
    return skew_join(
        exposed_totals, stratum_totals, "stratum", spread_by="campaign"
    ).select(*_CELL_KEYS, count.alias("controls"), dispersion.alias("dispersion"))


def _with_later_sales(
    touches: DataFrame, sales: DataFrame, keys: list[str], name: str
) -> DataFrame:
    """Add the count of same-key sales at or after each touch, using a reverse running sum."""
    timeline = union_by_name([touches, sales.select(*keys, "timestamp", "sale")])
    running_counts = with_running_aggregates(
        materialize(timeline),
        keys,
        order_by=[desc("timestamp"), desc("sale"), "unit", "campaign"],
        measures={name: (F.sum, all_not_null("sale").cast("long"))},
    )
    return running_counts.filter(isnull("sale")).drop("sale")
