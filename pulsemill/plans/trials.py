"""Shared inputs for all experiment jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, expr, lit

from pulsemill.functions.dates import DaySet, Period
from pulsemill.functions.measures import ctr_or_zero
from pulsemill.operators.combine import get_broadcast_limit
from pulsemill.operators.experiments import units, variance_reduction
from pulsemill.operators.experiments.variance_reduction import PRE_PERIOD_DAYS
from pulsemill.operators.ranking import tally
from pulsemill.sources import logs

# The phase in which the treatment is enabled.
AB_PHASE = "ab"

# Estimated hash table size of one `explode_arm_days` row, excluding the experiment name.
_BYTES_PER_ARM_DAY = 120


class ExperimentSet:
    """A set of experiments, optionally filtered by phase, and the feed events of their arms.

    Experiments are read from the `experiment_list` path if given, otherwise from the source.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        phase: str | None = None,
        experiment_list: str | None = None,
    ) -> None:
        self._spark, self._source = spark, source
        path = experiment_list or logs.table_path(source, logs.EXPERIMENTS)
        self.listed = logs.read_experiments(spark, path, phase)
        # Join conditions cannot prune the log scan, so collect the dates and groups as literals.
        # The collect is bounded: one row per start date, with its end date and the groups in use.
        num_days_expr = (
            f"greatest(datediff(end_date, start_date) + 1, {PRE_PERIOD_DAYS})"
        )
        by_start_date = self.listed.groupBy("start_date").agg(
            expr("max(greatest(start_date, end_date)) AS end_date"),
            expr(
                "array_union(collect_set(control_group), collect_set(test_group)) AS groups"
            ),
            expr(
                f"sum(2L * {num_days_expr} * (octet_length(experiment) + {_BYTES_PER_ARM_DAY})) AS bytes"
            ),
        )
        self._starts = by_start_date.collect()
        active_days = DaySet.covering(
            Period(row.start_date, row.end_date) for row in self._starts
        )
        groups = sorted({group for row in self._starts for group in row.groups})
        feed = logs.read_feed(spark, source, active_days).filter(
            col("exp_group").isin(groups)
        )
        self.events = units.join_arm_events(
            feed, self._as_lookup(units.explode_arm_days(self.listed))
        )

    def whole_feed(self) -> DataFrame:
        """Read the full feed history for all groups, up to the latest experiment end date."""
        max_end_date = max((row.end_date for row in self._starts), default=None)
        return logs.read_feed(self._spark, self._source, Period(last=max_end_date))

    def units(self) -> DataFrame:
        """Return views and likes per experiment, arm and user."""
        return units.experiment_units(self.events)

    def tally(self) -> DataFrame:
        """Count the units in each arm for each combination of views, likes and CTR."""
        return aggregate_units(self.units())

    def covariates(self) -> DataFrame:
        """Return each unit's CTR during its experiment and in the one-week pre-period."""
        pre_periods = DaySet.covering(
            Period.before(row.start_date, PRE_PERIOD_DAYS) for row in self._starts
        )
        history = logs.read_feed(self._spark, self._source, pre_periods)
        pre_period_lookup = self._as_lookup(
            variance_reduction.explode_pre_period_days(self.listed)
        )
        return variance_reduction.pre_period_covariate(
            self.events, history, pre_period_lookup
        )

    def complete(self, results: DataFrame, **key_values: list[str]) -> DataFrame:
        """Add rows for experiments with no units, with counts set to 0 and other columns null.

        Each keyword argument maps an additional key column of `results` to its expected values.
        """
        expected_keys = self.listed.select("experiment")
        for key, values in key_values.items():
            expected_keys = expected_keys.withColumn(key, explode(lit(values)))
        count_defaults = {
            name: 0 for name, data_type in results.dtypes if data_type == "bigint"
        }
        joined_df = expected_keys.join(results, expected_keys.columns, "left").select(
            *results.columns
        )
        return joined_df.fillna(count_defaults) if count_defaults else joined_df

    def _as_lookup(self, lookup_df: DataFrame) -> DataFrame:
        can_broadcast = sum(row.bytes for row in self._starts) <= get_broadcast_limit(
            self._spark
        )
        return broadcast(lookup_df) if can_broadcast else lookup_df


def aggregate_units(units_df: DataFrame) -> DataFrame:
    """Compute the same counts as `ExperimentSet.tally` from an existing unit table."""
    return tally(units_df, ["experiment", "arm", "views", "likes"]).select(
        "*", ctr_or_zero()
    )
