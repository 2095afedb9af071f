"""Small synthetic shop dataset with a high density of edge cases.

Values are drawn from low-cardinality domains, so ids are duplicated, loads contain conflicting
record versions, and timestamps tie or fall exactly on window boundaries. The data is also skewed:
one user, one campaign and one product each account for a third of the rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tallyhouse.datasets import CHANNELS
from tallyhouse.functions.times import KEY_TIME_FORMAT

# Dates exactly 1 and 30 days apart, spanning a year boundary, a leap day and a DST transition.
DAYS = [
    datetime(2023, 12, 11) + timedelta(days=days + step)
    for days in range(0, 150, 10)
    for step in (0, 1)
]
TIMES_OF_DAY = [
    timedelta(seconds=seconds)
    for seconds in (
        0,
        30,
        60.000001,
        120,
        1920,
        3720.000001,
        9000,
        21_600,
        86_399.999999,
    )
]
# February has no loads, and two loads straddle a month boundary.
LOAD_TIMES = [
    datetime(2023, 12, 22, 1, 0, 0, 500_000),
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 1, 1),
    datetime(2024, 1, 1, 5),
    datetime(2024, 1, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 31, 9),
    datetime(2024, 4, 30, 6),
]
# A late-arriving batch, a batch with the same timestamp as the last load, and two newer batches.
BATCH_TIMES = [
    datetime(2024, 3, 10, 2, 45),
    LOAD_TIMES[-1],
    datetime(2024, 5, 9),
    datetime(2024, 5, 11),
]

# Synthetic emails that link accounts through case and whitespace variants and a shared placeholder.
EMAILS = [
    *(f"person{number}@mail.example" for number in range(60)),
    *(f" PERSON{number}@Mail.Example " for number in range(10)),
    "guest@checkout.example",
    " Guest@checkout.example",
    "",
    " ",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def choice_or_null(*values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def skewed_id(prefix: str, cardinality: int) -> str | None:
        return (
            f"{prefix}0"
            if rng.random() < 1 / 3
            else choice_or_null(f"{prefix}{rng.randrange(cardinality)}")
        )

    def random_event_time(load_time: datetime) -> datetime | None:
        days = [day for day in DAYS if day <= load_time + timedelta(days=1)]
        day = rng.choice(days[-6:] if rng.random() < 0.5 else days)
        return choice_or_null(day + rng.choice(TIMES_OF_DAY))

    def random_date() -> date | None:
        return choice_or_null(rng.choice(DAYS).date())

    def make_user(load_time: datetime) -> tuple:
        segment = choice_or_null("Hikers", "hikers", "Students", "")
        return (
            f"u{rng.randrange(36)}",
            choice_or_null("Åsa", "Bo"),
            choice_or_null(*EMAILS),
            segment,
            random_date(),
        )

    def make_product(load_time: datetime) -> tuple:
        category = choice_or_null("Camping", "Camping", "camping", "Cycling")
        return (
            f"p{rng.randrange(24)}",
            choice_or_null("😀", "～"),
            category,
            choice_or_null(0.0, 19.99, 19.99),
        )

    def make_campaign(load_time: datetime) -> tuple:
        channel = choice_or_null(*CHANNELS, "Video ", "unknown", "direct")
        return (
            f"c{rng.randrange(2, 18) % 17}",
            choice_or_null("Sale"),
            channel,
            random_date(),
            random_date(),
        )

    def make_ad_event(load_time: datetime) -> tuple:
        event_type = choice_or_null(
            "impression", "impression", "click", "click", "Click"
        )
        campaign_id = skewed_id("c", 14)
        platform = (
            None
            if campaign_id == "c3"
            else choice_or_null("browser", "phone_app", "Browser")
        )
        event_id = f"e{rng.randrange(1200)}"
        return (
            event_id,
            skewed_id("u", 40),
            campaign_id,
            event_type,
            random_event_time(load_time),
            platform,
        )

    def make_conversion(load_time: datetime) -> tuple:
        revenue = choice_or_null(0.0, -10.05, 0.01, 2.01, 19.99, 19.99, 1234.57)
        foreign_keys = skewed_id("u", 40), skewed_id("p", 18), skewed_id("c", 16)
        return (
            f"v{rng.randrange(400)}",
            *foreign_keys,
            random_event_time(load_time),
            revenue,
        )

    def generate_rows_with_duplicates(
        make_row, load_times: list[datetime], count: int
    ) -> list[tuple]:
        rows = [
            (*make_row(load_time), load_time)
            for load_time in rng.choices(load_times, k=count)
        ]
        duplicates = rng.sample(rows, count // 5)
        return rows + [
            (*row[:-1], max(row[-1], rng.choice(load_times))) for row in duplicates
        ]

    table_specs = {
        "users": (make_user, 70),
        "products": (make_product, 60),
        "campaigns": (make_campaign, 50),
        "ad_events": (make_ad_event, 900),
        "conversions": (make_conversion, 300),
    }
    tables = {"batch_manifest": [("metadata/20240509_000000.json", BATCH_TIMES[2])]}
    for name, (make_row, count) in table_specs.items():
        raw_rows = generate_rows_with_duplicates(make_row, LOAD_TIMES, count)
        unchanged_rows = [
            (*row[:-1], rng.choice(BATCH_TIMES))
            for row in rng.sample(raw_rows, count // 5)
        ]
        tables[f"raw_{name}"] = raw_rows
        tables[f"landing_{name}"] = (
            generate_rows_with_duplicates(make_row, BATCH_TIMES, count // 3)
            + unchanged_rows
        )
        manifest_batch_times = [
            *rng.sample(BATCH_TIMES, 3),
            rng.choice(BATCH_TIMES),
            datetime(2024, 6, 1),
        ]
        tables["batch_manifest"] += [
            (
                f"{name}/{batch_time:{KEY_TIME_FORMAT}}.parquet",
                batch_time + timedelta(minutes=attempt),
            )
            for attempt, batch_time in enumerate(manifest_batch_times)
        ]
    holdout_rows = [
        (
            f"c{rng.randrange(14)}",
            skewed_id("u", 40),
            choice_or_null(True, False, False),
            random_event_time(LOAD_TIMES[-1]),
        )
        for _ in range(200)
    ]
    tables["campaign_holdouts"] = [
        *holdout_rows,
        *holdout_rows[:20],
        ("lonely", "u0", False, DAYS[0]),
    ]
    return tables
