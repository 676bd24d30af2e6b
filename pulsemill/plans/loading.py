"""Shared steps of the warehouse jobs: validating, extracting and loading daily log data."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pulsemill.functions.dates import ALL_TIME, DAY, DaySet, Period, utc_date
from pulsemill.operators import dimensions, facts, marts
from pulsemill.runtime import map_concurrently, materialize
from pulsemill.sources import logs
from pulsemill.sources.files import inspect_log
from pulsemill.sources.schemas import PROFILE_COLUMNS, USER_ATTRIBUTES
from pulsemill.sources.validation import ValidationError
from pulsemill.sources.warehouse import Warehouse

FEED_FACTS = ("fact_daily_feed", "fact_daily_posts")
MESSAGE_FACTS = ("fact_daily_messenger", "fact_user_connections")

# Table name -> source log -> required columns.
SOURCE_COLUMNS = {
    **dict.fromkeys(FEED_FACTS, {logs.FEED: ("user_id", "post_id", "action", "time")}),
    **dict.fromkeys(MESSAGE_FACTS, {logs.MESSAGES: ("user_id", "receiver_id", "time")}),
    "dim_users": dict.fromkeys(logs.SCHEMAS, ("user_id", "time", *USER_ATTRIBUTES)),
}
LOADED_TABLES = tuple(SOURCE_COLUMNS)


class WarehouseLoader:
    """Loads logs from a source directory into a warehouse, with its accepted late-arriving rows."""

    def __init__(self, source: str, warehouse: Warehouse) -> None:
        self._source = source
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._idle_files: dict[tuple[str, Period | DaySet], list[str]] = {}

    def problems(
        self, period: Period | DaySet, table_names: Collection[str] = LOADED_TABLES
    ) -> dict[str, str]:
        """Return an error message for each table that cannot be built from the period's files.

        Also records the files with no rows in the period, so later reads of it can skip them.
        """

        def validate_log(log_name: str) -> dict[str, str]:
            path = logs.table_path(self._source, log_name)
            inspection = inspect_log(self._spark, path, logs.SCHEMAS[log_name], period)
            self._idle_files[log_name, period] = inspection.idle_files
            return inspection.problems

        required_logs = list(
            {
                log_name: None
                for name in table_names
                for log_name in SOURCE_COLUMNS[name]
            }
        )
        errors_by_log = dict(
            zip(
                required_logs,
                map_concurrently(self._spark, validate_log, required_logs),
            )
        )
        errors_by_table = {
            name: "; ".join(
                error
                for log_name, columns in SOURCE_COLUMNS[name].items()
                for column, error in errors_by_log[log_name].items()
                if column in columns
            )
            for name in table_names
        }
        return {name: error for name, error in errors_by_table.items() if error}

    def require(
        self, period: Period | DaySet, table_names: Collection[str] = LOADED_TABLES
    ) -> None:
        """Raise `ValidationError` if `problems` reports an error for any of the tables."""
        for name, error in self.problems(period, table_names).items():
            raise ValidationError(f"{name}: {error}")

    def read_feed(self, period: Period | DaySet) -> DataFrame:
        """Read the period's feed events, including accepted late-arriving rows."""
        return self._read(logs.FEED, period).unionByName(
            self._warehouse.late_feed.read(period)
        )

    def read_logs(self, period: Period | DaySet) -> tuple[DataFrame, DataFrame]:
        """Read the period's feed events (see `read_feed`) and messages."""
        return self.read_feed(period), self._read(logs.MESSAGES, period)

    def extract(
        self, period: Period | DaySet, table_names: Collection[str] = LOADED_TABLES
    ) -> dict[str, DataFrame]:
        """Build the requested tables as of the day after the period.

        Each log is aggregated once, and its fact tables share the result.
        """

        def extract_feed_facts() -> dict[str, DataFrame]:
            interactions = facts.post_contacts(self.read_feed(period))
            return facts.build_feed_facts(facts.materialize_by_date(interactions))

        def extract_message_facts() -> dict[str, DataFrame]:
            messages = self._read(logs.MESSAGES, period)
            return facts.build_message_facts(materialize(facts.message_edges(messages)))

        def extract_users() -> dict[str, DataFrame]:
            latest_users = dimensions.dim_users(
                *self.read_logs(period), version=period.last + DAY
            )
            return {"dim_users": materialize(latest_users)}

        builders = {
            FEED_FACTS: extract_feed_facts,
            MESSAGE_FACTS: extract_message_facts,
            ("dim_users",): extract_users,
        }
        selected_builders = [
            build
            for outputs, build in builders.items()
            if set(outputs) & set(table_names)
        ]
        results = map_concurrently(
            self._spark, lambda build: build(), selected_builders
        )
        return {
            name: df
            for tables in results
            for name, df in tables.items()
            if name in table_names
        }

    def without_history(
        self, table_names: Collection[str] = LOADED_TABLES
    ) -> list[str]:
        """Return the names of the tables that have never been backfilled."""
        return [name for name in table_names if not self._warehouse.is_complete(name)]

    def load_history(self, tables: Mapping[str, DataFrame]) -> None:
        """Load the tables and mark them as backfilled."""

        def backfill_table(name: str) -> None:
            self._warehouse.load(name, tables[name])
            self._warehouse.mark_complete(name)

        map_concurrently(self._spark, backfill_table, tables)

    def merged(self, extracts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Return the extracts with `dim_users`, if present, upserted into the existing users."""
        tables = dict(extracts)
        if "dim_users" in tables:
            existing_users = self._warehouse.table("dim_users")
            tables["dim_users"] = dimensions.upsert_dim_users(
                existing_users, tables["dim_users"]
            )
        return tables

    def restate(self, late_events: DataFrame, dates: Collection[date]) -> None:
        """Rebuild the feed facts for the `dates` of accepted late rows, and the affected users."""
        warehouse = self._warehouse
        affected_days = DaySet.of(dates)
        if not dates:
            return
        has_users = bool(warehouse.numbered("dim_users", "snapshot"))
        self.require(affected_days, FEED_FACTS + ("dim_users",) * has_users)
        warehouse.load_all(self.extract(affected_days, FEED_FACTS))
        if has_users:
            sender_activity = warehouse.table("fact_daily_messenger").filter(
                "messages_sent > 0"
            )
            activity = warehouse.table("fact_daily_feed").unionByName(
                sender_activity, allowMissingColumns=True
            )
            restated_users = dimensions.restate_dim_users(
                warehouse.table("dim_users"),
                *self.read_logs(affected_days),
                late_events.select("user_id").distinct(),
                activity.filter(col("date") >= min(dates)),
            )
            warehouse.load("dim_users", restated_users)

    def _read(self, log_name: str, period: Period | DaySet) -> DataFrame:
        path = logs.table_path(self._source, log_name)
        skipped_files = self._idle_files.get((log_name, period), ())
        return logs.read_events(
            self._spark, path, logs.SCHEMAS[log_name], period, idle_files=skipped_files
        )


def collect_event_dates(events: DataFrame) -> list[date]:
    """Return the sorted distinct UTC event dates. One row per day is small enough to collect."""
    return sorted(row.date for row in events.select(utc_date()).distinct().collect())


def rebuild_marts(warehouse: Warehouse, period: Period = ALL_TIME) -> None:
    """Overwrite the three marts using the stored users and the period's stored facts.

    This is a full refresh, because a user's new attributes or earlier first-seen date also affect
    other dates.
    """
    feed_fact, messenger_fact, users = map_concurrently(
        warehouse.spark,
        warehouse.table,
        ["fact_daily_feed", "fact_daily_messenger", "dim_users"],
    )
    period_facts = (
        fact.filter(period.has_date()) for fact in (feed_fact, messenger_fact)
    )
    warehouse.load_all(
        marts.build_marts(*period_facts, users.select("user_id", *PROFILE_COLUMNS))
    )
