"""Bootstrap replicates of order-based statistics, such as quantiles and rank sums.

As in `replicates`, a resample is represented as a count per distinct value and is drawn block by
block. Here the blocks are range partitions of the values of both arms. All blocks use a shared seed
to derive the same allocation of each arm's draws, so each block can compute how many units were
drawn from lower ranges. This makes its contribution to a rank sum or quantile additive.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from pulsemill.functions.measures import named, sums
from pulsemill.operators.combine import with_group_stats
from pulsemill.operators.experiments.replicates import (
    ROWS_PER_BLOCK,
    draw_with_replacement,
    explode_replicate_chunks,
)
from pulsemill.operators.experiments.units import ARMS
from pulsemill.operators.ranking import get_frequency_expr, with_running_count
from pulsemill.runtime import (
    materialize,
    register_pickle_by_value,
    repartition_across_cores,
)

register_pickle_by_value(__name__)

# ID of the replicate that includes every unit exactly once, giving the observed statistics.
OBSERVED_REPLICATE = -1


class Resample(NamedTuple):
    """One arm's draws from one block, with a row per replicate and a column per value.

    `values` is sorted in ascending order. `taken` counts the units drawn for each value, and
    `below` counts those drawn with a smaller value across all blocks. `size` is the total arm size.
    """

    values: np.ndarray
    taken: np.ndarray
    below: np.ndarray
    size: int


# Computes a block's partial sum for each replicate from the control and test resamples.
Term = Callable[[Resample, Resample], np.ndarray]


def power_sum(exponent: int) -> Callable[[Resample], np.ndarray]:
    """Return a term that sums an arm's values raised to `exponent`."""
    return lambda arm: arm.taken @ arm.values**exponent


def quantile(level: float) -> Callable[[Resample], np.ndarray]:
    """Return a term for an arm's value at position `level` * (size - 1), linearly interpolated."""

    def compute_contribution(arm: Resample) -> np.ndarray:
        def value_at(position: float) -> np.ndarray:
            return (
                (arm.below <= position) & (position < arm.below + arm.taken)
            ) @ arm.values

        lower, fraction = divmod(level * (arm.size - 1), 1)
        return (1 - fraction) * value_at(lower) + fraction * value_at(lower + 1)

    return compute_contribution


def per_arm_terms(
    terms: Mapping[str, Callable[[Resample], np.ndarray]],
) -> dict[str, Term]:
    """Expand each single-arm term into one term per arm, named `<arm>_<name>`."""

    def bind_to_arm(term: Callable[[Resample], np.ndarray], arm_index: int) -> Term:
        return lambda *arms: term(arms[arm_index])

    return {
        f"{arm}_{name}": bind_to_arm(term, arm_index)
        for name, term in terms.items()
        for arm_index, arm in enumerate(ARMS)
    }


def wins(control: Resample, test: Resample) -> np.ndarray:
    """Count pairs where the test unit is greater, with ties counting half (Mann-Whitney U)."""
    return (test.taken * (control.below + control.taken / 2)).sum(axis=1)


def ties(control: Resample, test: Resample) -> np.ndarray:
    """Compute the tie correction term: the sum of t^3 - t over tie groups of size t."""
    tie_counts = (control.taken + test.taken).astype(float)
    return (tie_counts * (tie_counts * tie_counts - 1)).sum(axis=1)


def distinct_values(control: Resample, test: Resample) -> np.ndarray:
    """Count the distinct values drawn across both arms."""
    return np.count_nonzero(control.taken + test.taken, axis=1)


RANK_TERMS = {"wins": wins, "ties": ties, "distinct_values": distinct_values}


def ordered_replicate_sums(
    units: DataFrame,
    column: str,
    terms: Mapping[str, Term],
    by: Sequence[str],
    replicates: int,
    seed: int = 0,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Sum each term per group and `replicate`, including `OBSERVED_REPLICATE`. Nulls are ignored.

    Each arm is resampled with replacement at its original size. A group's draws depend only on the
    seed, its key and its own values.
    """

    def resample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, draw_struct in enumerate(batch["draw"]):
                draw = draw_struct.as_py()
                arms = [_build_resample(draw, arm) for arm in ARMS]
                end = draw["first_replicate"] + draw["replicates"]
                replicate_ids = np.arange(
                    draw["first_replicate"] or OBSERVED_REPLICATE, end
                )
                keys = batch["keys"].take(np.full(len(replicate_ids), row_index))
                totals = {
                    name: term(*arms).astype(float) for name, term in terms.items()
                }
                yield pa.record_batch(
                    {"keys": keys, "replicate": replicate_ids, **totals}
                )

    draws = explode_replicate_chunks(
        _build_blocks(units, column, by, rows_per_block), replicates
    ).select(
        struct(*by).alias("keys"),
        struct(
            *("cells", "block", "blocks", "first_replicate", "replicates"),
            xxhash64(lit(seed), *by, "first_replicate").alias("seed"),
        ).alias("draw"),
    )
    sums_schema = StructType.fromDDL(
        ", ".join(["replicate long", *(f"{name} double" for name in terms)])
    )
    partial_sums = repartition_across_cores(draws).mapInArrow(
        resample_blocks, StructType([draws.schema["keys"], *sums_schema])
    )
    return (
        partial_sums.select("keys.*", *sums_schema.names)
        .groupBy(*by, "replicate")
        .agg(*sums(*terms))
    )


def _build_blocks(
    units: DataFrame, column: str, by: Sequence[str], rows_per_block: int
) -> DataFrame:
    """Return one row per group and `block`, with its `cells` and the arm sizes of all `blocks`."""
    arm_count_exprs = {
        arm: f"sum(if(arm = '{arm}', {get_frequency_expr(units)}, 0))" for arm in ARMS
    }
    values = units.filter(f"{column} IS NOT NULL").withColumn(
        "value", col(column).cast("double")
    )
    cells = (
        values.groupBy(*by, "value")
        .agg(*named(arm_count_exprs))
        .withColumn("frequency", lit(1))
    )
    blocks = materialize(
        with_running_count(cells, by, "value")
        .groupBy(*by, expr(f"below div {rows_per_block:d} AS block"))
        .agg(
            *sums(*ARMS),
            sort_array(collect_list(struct("value", *ARMS))).alias("cells"),
        )
    )
    block_sizes = sort_array(collect_list(struct("block", *ARMS))).alias("blocks")
    return with_group_stats(blocks, blocks.groupBy(*by).agg(block_sizes), by)


def _build_resample(draw: dict, arm: str) -> Resample:
    values = np.array([cell["value"] for cell in draw["cells"]])
    unit_counts = np.array([cell[arm] for cell in draw["cells"]])
    block = draw["block"]
    block_sizes = np.array([entry[arm] for entry in draw["blocks"]])

    def sample_counts(
        population: np.ndarray, sizes: np.ndarray, *stream_ids: int
    ) -> np.ndarray:
        if not population.any():
            return np.zeros((len(sizes), len(population)), np.int64)
        rng = np.random.default_rng(
            [draw["seed"] % 2**64, ARMS.index(arm), *stream_ids]
        )
        return draw_with_replacement(rng, population, sizes)

    allocation = sample_counts(
        block_sizes, np.full(draw["replicates"], block_sizes.sum()), 0
    )
    sampled = sample_counts(unit_counts, allocation[:, block], 1, block)
    if draw["first_replicate"] == 0:
        allocation = np.vstack([block_sizes, allocation])
        sampled = np.vstack([unit_counts, sampled])
    count_below = (
        allocation[:, :block].sum(axis=1, keepdims=True)
        + sampled.cumsum(axis=1)
        - sampled
    )
    return Resample(values, sampled, count_below, int(block_sizes.sum()))
