"""Storage layer for the star schema and its marts."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, pmod, xxhash64

from pulsemill.operators.combine import measure
from pulsemill.runtime import map_concurrently
from pulsemill.sources import schemas
from pulsemill.sources.dated_log import DatedLog
from pulsemill.sources.store import TableStore
from pulsemill.sources.validation import conform_to_schema

SCHEMAS = {
    "fact_daily_feed": schemas.FACT_DAILY_FEED,
    "fact_daily_posts": schemas.FACT_DAILY_POSTS,
    "fact_daily_messenger": schemas.FACT_DAILY_MESSENGER,
    "fact_user_connections": schemas.FACT_USER_CONNECTIONS,
    "dim_users": schemas.DIM_USERS,
    "dim_dates": schemas.DIM_DATES,
    "mart_app_daily": schemas.MART_APP_DAILY,
    "mart_feed_daily": schemas.MART_FEED_DAILY,
    "mart_messenger_daily": schemas.MART_MESSENGER_DAILY,
}

# Unique key of each fact table within a date partition. Files are sorted by this key.
FACT_KEYS = {
    "fact_daily_feed": ("user_id",),
    "fact_daily_posts": ("post_id",),
    "fact_daily_messenger": ("user_id",),
    "fact_user_connections": ("sender_id", "receiver_id"),
}

MARTS = ("mart_app_daily", "mart_feed_daily", "mart_messenger_daily")


class Warehouse(TableStore):
    """Stores four date-partitioned facts, user dimension snapshots, a date dimension and marts.

    Accepted late-arriving rows are stored in `late_feed`, since they are not in any source log.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(spark, root)
        self.late_feed = DatedLog(self, "accepted_late_rows", schemas.FEED_ACTIONS)
        self._buckets = self.read_note("fact_buckets") or 1

    def divide_dates(self, num_buckets: int) -> None:
        """Set the number of hash buckets per fact date partition, so upserts rewrite less data.

        The count must be set before the first load and is persisted for all later writers.
        """
        if num_buckets != self._buckets:
            if self._buckets > 1 or any(map(self.exists, FACT_KEYS)):
                raise ValueError(
                    f"the facts at {self.root} have {self._buckets} bucket(s) a date"
                )
            self.write_note("fact_buckets", num_buckets)
            self._buckets = num_buckets

    def load(self, name: str, df: DataFrame) -> None:
        """Validate and write `df`, replacing matching fact partitions or any other table whole."""
        output_df = conform_to_schema(name, df, SCHEMAS[name])
        if name in FACT_KEYS:
            partition_cols = ["date", "bucket"] if self._buckets > 1 else ["date"]
            if self._buckets > 1:
                output_df = output_df.withColumn("bucket", self._bucket(name))
            # Rebalance so small partitions get one file and large ones are split across tasks.
            rebalanced_df = output_df.hint("rebalance", *partition_cols)
            sorted_df = rebalanced_df.sortWithinPartitions(
                *partition_cols, *FACT_KEYS[name]
            )
            self.replace_partitions(name, sorted_df, partition_cols)
        elif name == "dim_users":
            self.publish(name, output_df)
        else:
            self.replace(name, output_df)

    def upsert(self, name: str, df: DataFrame, dates: Collection[date]) -> None:
        """Upsert fact rows for the given dates, rewriting only the affected partitions."""
        if self.exists(name):
            df, is_small = measure(df)
            join_keys = ["date", *FACT_KEYS[name]]
            partitions = dates
            if self._buckets > 1:
                # Safe to collect: at most one row per date and bucket.
                affected_buckets = (
                    df.select("date", self._bucket(name)).distinct().collect()
                )
                partitions = [
                    f"{day}/bucket={bucket}" for day, bucket in affected_buckets
                ]
            existing_df = self.read_partitions(name, SCHEMAS[name], "date", partitions)
            updates_df = broadcast(df) if is_small else df
            df = df.unionByName(existing_df.join(updates_df, join_keys, "left_anti"))
        self.load(name, df)

    def load_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Load several tables concurrently."""
        map_concurrently(self.spark, lambda name: self.load(name, tables[name]), tables)

    def table(self, name: str) -> DataFrame:
        """Read the current version of a warehouse table."""
        read = self.latest if name == "dim_users" else self.read
        return read(name, SCHEMAS[name])

    def on_dates(self, name: str, dates: Collection[date]) -> DataFrame:
        """Read the given date partitions of a fact table without listing the whole table."""
        return self.read_partitions(name, SCHEMAS[name], "date", dates)

    def _bucket(self, name: str) -> Column:
        return pmod(xxhash64(FACT_KEYS[name][0]), self._buckets)
