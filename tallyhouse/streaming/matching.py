"""Join conversions to recent preceding clicks, regardless of arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.events import is_click
from tallyhouse.functions.times import as_date
from tallyhouse.operators.calendar import collect_distinct_dates
from tallyhouse.operators.joins import grid_join, union_by_name
from tallyhouse.sources.files import Folder
from tallyhouse.sources.tables import AppendTable
from tallyhouse.streaming.job import StreamingJob, deduplicate_stream

CLICK_WINDOW = timedelta(days=1)

_MATCH_COLUMNS = (
    "conversion_id",
    "event_id",
    "campaign_id",
    "clicked_at",
    "converted_at",
)


class ClickMatcher(StreamingJob):
    """Matches each conversion to clicks with the same user and campaign in the previous 24 hours.

    The input is a union of ad events and conversions, and every version of a record is joined.
    With unbounded lateness, a stream-stream join could never evict state, nor could it split a hot
    key. Rows are stored in a table instead, and a micro-batch reads only its own and adjacent dates.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.seen = AppendTable(
            folder / "clicks_and_conversions",
            "conversion_id string, event_id string, user_id string, campaign_id string, "
            "timestamp timestamp_ntz, date date",
            sort_by="date",
        )
        self.matches = AppendTable(
            folder / "matches",
            "conversion_id string, event_id string, campaign_id string, "
            "clicked_at timestamp_ntz, converted_at timestamp_ntz, date date",
            sort_by="date",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        join_cols = ["user_id", "campaign_id", "timestamp"]
        valid_df = stream.filter(
            (is_click() | all_not_null("conversion_id")) & all_not_null(*join_cols)
        )
        deduplicated_df = deduplicate_stream(
            valid_df, ["conversion_id", "event_id", *join_cols]
        )
        return deduplicated_df.withColumn("date", as_date("timestamp"))

    def apply(self, df: DataFrame, batch_id: str) -> None:
        new_df = self.seen.append(df, batch_id)
        if not self.seen.parts_before(batch_id):
            self.matches.append(
                _join_conversions_to_clicks(new_df, new_df).distinct(), batch_id
            )
            return
        dates = {
            day + offset * CLICK_WINDOW
            for day in collect_distinct_dates(new_df)
            for offset in (-1, 0, 1)
        }
        date_filter = col("date").isin(sorted(dates))
        history_df = self.seen.read_before(batch_id).filter(date_filter)
        existing_matches = self.matches.read_before(batch_id).filter(date_filter)
        matches = union_by_name(
            [
                _join_conversions_to_clicks(
                    new_df, union_by_name([history_df, new_df])
                ),
                _join_conversions_to_clicks(history_df, new_df),
            ]
        )
        self.matches.append(matches.subtract(existing_matches), batch_id)

    def read(self) -> DataFrame:
        return self.matches.read().select(*_MATCH_COLUMNS)


def _join_conversions_to_clicks(
    conversion_source: DataFrame, click_source: DataFrame
) -> DataFrame:
    """Return matches dated by conversion, joining only clicks from the same or previous date."""
    join_keys = ["user_id", "campaign_id"]
    conversions = conversion_source.filter(all_not_null("conversion_id")).select(
        *join_keys,
        "conversion_id",
        col("timestamp").alias("converted_at"),
        explode(array("date", col("date") - 1)).alias("date"),
    )
    clicks = click_source.filter(all_not_null("event_id")).select(
        *join_keys, "event_id", col("timestamp").alias("clicked_at"), "date"
    )
    converted_at = col("converted_at")
    return (
        grid_join(
            conversions,
            clicks,
            [*join_keys, "date"],
            spread_by=("conversion_id", "event_id"),
        )
        .filter(
            col("clicked_at").between(converted_at - lit(CLICK_WINDOW), converted_at)
        )
        .select(*_MATCH_COLUMNS, as_date(converted_at).alias("date"))
    )
