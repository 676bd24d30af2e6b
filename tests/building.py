"""Builders for small test datasets. All rows, names and places are synthetic."""

import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pulsemill.sources import schemas

SOURCE_SCHEMAS = {
    "feed_actions": schemas.FEED_ACTIONS,
    "message_actions": schemas.MESSAGE_ACTIONS,
    "late_feed_actions": schemas.FEED_ACTIONS,
    "stored_users": schemas.DIM_USERS,
    "experiments": schemas.EXPERIMENTS,
    "special_days": schemas.SPECIAL_DAYS,
}

DEFAULT_USER = {
    "gender": 1,
    "age": 30,
    "os": "iOS",
    "source": "ads",
    "country": "Northland",
    "city": "Harbour",
    "exp_group": 1,
}

# Deliberately dirty synthetic values. The first two values of each attribute are the typical ones.
_EDGE_CASE_TEXTS = ["null", "", ' a,"b"\\ ', "two\r\nlines", "\uffee", "\U0001f3d9"]
_ATTRIBUTE_VALUES = {
    "gender": [0, 1, 2, None],
    "age": [24, 25, 40, 41, 55, 56, -1, 0, 255, 999, None],
    "os": ["Android", "iOS", "android", "iOS ", "", None],
    "source": ["ads", "organic", "Ads", "unknown", "", None],
    "country": ["Northland", "Southland", "\u00d6stland", "all", "unknown", None],
    "city": ["Harbour", "Mill", *_EDGE_CASE_TEXTS, None],
    "exp_group": [1, 2, 0, 3, 4, -1, None],
}


def parse_utc(time: str | datetime) -> datetime:
    """A UTC time from text such as '2025-08-01 10:00'."""
    return datetime.fromisoformat(time) if isinstance(time, str) else time


def view(
    user_id: int, time: str | datetime, post: int = 1, **overrides: object
) -> dict:
    """Build a view event with default user attributes and optional column overrides."""
    row = {
        "user_id": user_id,
        "post_id": post,
        "action": "view",
        "time": parse_utc(time),
    }
    return row | DEFAULT_USER | overrides


def like(
    user_id: int, time: str | datetime, post: int = 1, **overrides: object
) -> dict:
    """Build a like event with the same defaults as `view`."""
    return view(user_id, time, post, action="like", **overrides)


def message(
    sender: int, receiver: int, time: str | datetime, **overrides: object
) -> dict:
    """Build a message event with default user attributes and optional column overrides."""
    return (
        {"user_id": sender, "receiver_id": receiver, "time": parse_utc(time)}
        | DEFAULT_USER
        | overrides
    )


def experiment(
    name: str, phase: str, groups: tuple[int, int], start: str, end: str
) -> dict:
    """Build a row for the `experiments` table."""
    arms = dict(zip(("control_group", "test_group"), groups))
    return {"experiment": name, "phase": phase} | arms | _parse_date_range(start, end)


def make_special_day(kind: str, start: str, end: str) -> dict:
    """Build a row for the `special_days` table."""
    return {"kind": kind} | _parse_date_range(start, end)


def _parse_date_range(start: str, end: str) -> dict:
    return {
        "start_date": date.fromisoformat(start),
        "end_date": date.fromisoformat(end),
    }


def make_unit_table(
    spark: SparkSession,
    control: Iterable,
    test: Iterable,
    columns: str = "value double",
) -> DataFrame:
    """Build one experiment's unit-level DataFrame from numbers, or tuples for multiple columns."""
    rows = [
        ("trial", arm, *(unit if isinstance(unit, tuple) else (float(unit),)))
        for arm, units in (("control", control), ("test", test))
        for unit in units
    ]
    return spark.createDataFrame(rows, f"experiment string, arm string, {columns}")


def append_source_files(source_dir: Path, **tables: Iterable[dict]) -> str:
    """Append a Parquet file to each source table, writing an empty file if no rows are given."""
    for name, schema in SOURCE_SCHEMAS.items():
        table_dir = source_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        ntz_schema = to_arrow_schema(schema, timestamp_utc=False)
        arrow_table = pa.Table.from_pylist(list(tables.get(name, [])), ntz_schema)
        pq.write_table(
            arrow_table,
            table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
        )
    return str(source_dir)


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate ten weeks of source data with data quality issues and skewed user and post keys."""
    rng = random.Random(seed)
    launch = datetime(2025, 6, 28)
    now = datetime(2025, 9, 9, 19, 20)

    def random_attributes() -> dict:
        return {
            name: rng.choice(values[:2] if rng.random() < 0.7 else values)
            for name, values in _ATTRIBUTE_VALUES.items()
        }

    users = [0, -5, 2**40, *range(1, 260)]
    feed, messages = [], []
    for user in users:
        profile = random_attributes()
        start = launch + timedelta(days=rng.randrange(70) if user else 0)
        for visit in range(rng.randint(1, 12) if user else 800):
            days = min(visit, 1) * rng.randrange(20 if user else 74)
            time = start + timedelta(
                days, hours=rng.choice([0, 19, 23]), minutes=rng.randrange(60)
            )
            for _ in range(rng.randint(1, 5)):
                time += timedelta(seconds=rng.choice([0, 0, 1, 40, 900]))
                attributes = profile if rng.random() < 0.9 else random_attributes()
                if time >= now or time.date() == date(2025, 9, 3):
                    continue
                if rng.random() < 0.25 or user % 11 == 1:
                    receiver = rng.choice([0, user, 9_000 + visit, rng.choice(users)])
                    messages.append(message(user, receiver, time, **attributes))
                else:
                    action = rng.choice(
                        ["view"] * 6 + ["like"] * 3 + [None, "View", "like "]
                    )
                    post = rng.choice([0, rng.randrange(4), rng.randrange(200)])
                    feed.append(view(user, time, post, action=action, **attributes))
    feed += rng.sample(feed, 60)
    messages += rng.sample(messages, 30)
    feed += [
        view(7_000, "2025-08-03 10:00", exp_group=8),
        like(7_001, "2025-08-03", exp_group=9),
    ]
    rng.shuffle(feed)
    rng.shuffle(messages)

    versions = [date(2025, 7, 1), date(2025, 9, 9), date(2025, 9, 10)]
    return {
        "feed_actions": feed,
        "message_actions": messages,
        "late_feed_actions": [
            *rng.sample(feed, 5),
            view(8_000, "2025-09-03 12:00"),
            view(0, "2025-08-01 00:00", action=None),
        ],
        "stored_users": [
            {"user_id": user, "version": rng.choice(versions)} | random_attributes()
            for user in rng.choices([*users, 8_500], k=400)
        ],
        "experiments": [
            experiment("ordinary", "ab", (1, 2), "2025-08-02", "2025-08-08"),
            experiment("rehearsal", "aa", (1, 2), "2025-07-26", "2025-08-01"),
            experiment("few_users", "ab", (0, 3), "2025-08-20", "2025-08-22"),
            experiment("no_history", "ab", (2, 1), "2025-06-20", "2025-07-06"),
            experiment("one_arm", "ab", (1, 77), "2025-08-02", "2025-08-08"),
            experiment("no_control_views", "ab", (9, 8), "2025-08-02", "2025-08-08"),
            experiment("nobody", "ab", (1, 2), "2026-01-01", "2026-01-07"),
        ],
        "special_days": [
            make_special_day("flashmob", "2025-08-16", "2025-08-23"),
            make_special_day("ads", "2025-06-01", "2025-07-02"),
            make_special_day("public holiday", "2025-08-22", "2025-08-25"),
        ],
    }
