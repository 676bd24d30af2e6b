"""Compute sums over thousands of random resamples at a cost nearly independent of user count.

Units with equal values are interchangeable, so a resample is represented as the number of units
drawn from each distinct row. These counts are multinomial for a bootstrap, multivariate
hypergeometric for a permutation, and Poisson for the Poisson bootstrap. Sampling the counts gives
exactly the same distribution as sampling individual units.

The distinct rows are hash-partitioned into blocks of bounded size, and each draw covers one block
and one chunk of replicates. For fixed-size resamples, all blocks first use a shared seed to derive
the same allocation of the sample size across blocks. Blocks and seeds depend only on a group's own
keys and values, so results are deterministic across task retries, reruns and clusters, and are
unaffected by other groups in the same run.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct, xxhash64
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from pulsemill.functions.measures import sums
from pulsemill.operators.combine import with_group_stats
from pulsemill.operators.experiments.units import per_arm
from pulsemill.operators.ranking import get_frequency_expr
from pulsemill.runtime import (
    materialize,
    register_pickle_by_value,
    repartition_across_cores,
)

register_pickle_by_value(__name__)

BOOTSTRAP = "bootstrap"
POISSON = "poisson"
PERMUTATION = "permutation"

ROWS_PER_BLOCK = 8_192
_REPLICATES_PER_CHUNK = 500
_NUMPY_HYPERGEOMETRIC_LIMIT = 10**9

_DRAW_SCHEMA = (
    StructType()
    .add("arm", StringType())
    .add("replicate", LongType())
    .add("sums", ArrayType(DoubleType()))
)


def replicate_sums(
    units: DataFrame,
    terms: Mapping[str, str],
    by: Sequence[str],
    scheme: str,
    replicates: int,
    seed: int = 0,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Sum each term per group, `replicate` and arm, into columns named `<arm>_<term>`.

    `terms` maps names to per-unit SQL expressions; units with a null term are excluded. `BOOTSTRAP`
    resamples each arm with replacement at its original size, `POISSON` gives each unit a Poisson(1)
    weight, and `PERMUTATION` randomly reassigns all units to arms, preserving the arm sizes.
    """
    if scheme not in (BOOTSTRAP, POISSON, PERMUTATION):
        raise ValueError(f"cannot draw replicates by the scheme {scheme!r}")
    draws = explode_replicate_chunks(
        _build_blocks(units, terms, by, scheme, rows_per_block), replicates
    ).select(
        struct(*by).alias("keys"),
        struct(
            *(
                "arm",
                "cells",
                "block",
                "blocks",
                "sample_size",
                "first_replicate",
                "replicates",
            ),
            xxhash64(lit(seed), *by, "arm", "first_replicate").alias("seed"),
            lit(scheme).alias("scheme"),
        ).alias("draw"),
    )
    schema = StructType([draws.schema["keys"], *_DRAW_SCHEMA])
    partial_sums = repartition_across_cores(draws).mapInArrow(_resample_blocks, schema)
    totals = per_arm(
        {name: f"sum(sums[{i}]) {{in_arm}}" for i, name in enumerate(terms)}
    )
    return (
        partial_sums.select("keys.*", *_DRAW_SCHEMA.names)
        .groupBy(*by, "replicate")
        .agg(*totals)
    )


def explode_replicate_chunks(blocks: DataFrame, replicates: int) -> DataFrame:
    """Explode blocks into one row per replicate chunk, with `first_replicate` and `replicates`."""
    if replicates < 1:
        raise ValueError(f"cannot draw {replicates} replicates")
    step = _REPLICATES_PER_CHUNK
    chunk_starts = f"explode(sequence(0, {replicates - 1}, {step})) AS first_replicate"
    chunk_size = f"least({step}, {replicates} - first_replicate) AS replicates"
    return blocks.selectExpr("*", chunk_starts).selectExpr("*", chunk_size)


def _build_blocks(
    units: DataFrame,
    terms: Mapping[str, str],
    by: Sequence[str],
    scheme: str,
    rows_per_block: int,
) -> DataFrame:
    """Return one row per population and `block`, with its `cells` and the sizes of all `blocks`.

    A population is the set of units that an `arm` is sampled from: the arm's own units, or those
    of both arms for a permutation.
    """
    frequency = get_frequency_expr(units)
    population_keys = [*by, "arm"]
    sampled_arm = "'test'" if scheme == PERMUTATION else "arm"
    non_null_units = units.filter(
        " AND ".join(f"{term} IS NOT NULL" for term in terms.values())
    )
    cells = materialize(
        non_null_units.selectExpr(
            *by,
            f"{sampled_arm} AS arm",
            f"CAST(array({', '.join(terms.values())}) AS array<double>) AS terms",
            f"{frequency} AS units",
            f"if(arm = {sampled_arm}, {frequency}, 0) AS sample_size",
        )
        .groupBy(*population_keys, "terms")
        .agg(*sums("units", "sample_size"))
    )
    block_counts = cells.groupBy(*population_keys).agg(
        expr(f"ceil(count(*) / {rows_per_block:d}) AS block_count")
    )
    blocks = (
        with_group_stats(cells, block_counts, population_keys)
        .groupBy(*population_keys, expr("pmod(xxhash64(terms), block_count) AS block"))
        .agg(
            *sums("units", "sample_size"),
            expr("sort_array(collect_list(struct(terms, units))) AS cells"),
        )
    )
    populations = blocks.groupBy(*population_keys).agg(
        *sums("sample_size"),
        expr("sort_array(collect_list(struct(block, units))) AS blocks"),
    )
    return with_group_stats(blocks.drop("sample_size"), populations, population_keys)


def _resample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, draw_struct in enumerate(batch["draw"]):
            draw = draw_struct.as_py()
            for arm, totals in _compute_block_sums(draw).items():
                num_replicates, num_terms = totals.shape
                offsets = np.arange(num_replicates + 1, dtype=np.int32) * num_terms
                yield pa.record_batch(
                    {
                        "keys": batch["keys"].take(np.full(num_replicates, row_index)),
                        "arm": pa.repeat(arm, num_replicates),
                        "replicate": draw["first_replicate"]
                        + np.arange(num_replicates),
                        "sums": pa.ListArray.from_arrays(offsets, totals.ravel()),
                    }
                )


def _compute_block_sums(draw: dict) -> dict[str, np.ndarray]:
    """Compute one block's partial sums per arm, with a row per replicate and a column per term."""
    terms = np.array([cell["terms"] for cell in draw["cells"]])
    unit_counts = np.array([cell["units"] for cell in draw["cells"]])
    seed = draw["seed"] % 2**64
    shared_rng = np.random.default_rng([seed, 0])
    block_rng = np.random.default_rng([seed, 1, draw["block"]])
    if draw["scheme"] == POISSON:
        return {
            draw["arm"]: block_rng.poisson(
                unit_counts, (draw["replicates"], len(unit_counts))
            )
            @ terms
        }

    sampler = (
        draw_with_replacement
        if draw["scheme"] == BOOTSTRAP
        else draw_without_replacement
    )
    block_sizes = {entry["block"]: entry["units"] for entry in draw["blocks"]}
    sample_sizes = np.full(draw["replicates"], draw["sample_size"])
    allocation = sampler(shared_rng, np.array(list(block_sizes.values())), sample_sizes)
    sampled = sampler(
        block_rng, unit_counts, allocation[:, list(block_sizes).index(draw["block"])]
    )
    if draw["scheme"] == BOOTSTRAP:
        return {draw["arm"]: sampled @ terms}
    return {"test": sampled @ terms, "control": (unit_counts - sampled) @ terms}


def draw_with_replacement(
    rng: np.random.Generator, units: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Draw multinomial counts for each sample size, given the number of `units` per category."""
    return rng.multinomial(sizes, units / units.sum())


def draw_without_replacement(
    rng: np.random.Generator,
    units: np.ndarray,
    sizes: np.ndarray,
    limit: int = _NUMPY_HYPERGEOMETRIC_LIMIT,
) -> np.ndarray:
    """Like `draw_with_replacement`, but draw multivariate hypergeometric counts."""
    sampled = np.empty((len(units), len(sizes)), dtype=np.int64)
    remaining_units = units.sum()
    remaining_draws = sizes.copy()
    for category, count in enumerate(units):
        remaining_units -= count
        if max(count, remaining_units) < limit:
            sampled[category] = rng.hypergeometric(
                count, remaining_units, remaining_draws
            )
        else:
            sampled[category] = _sample_large_hypergeometric(
                rng, count, remaining_units, remaining_draws
            )
        remaining_draws -= sampled[category]
    return sampled.T


def _sample_large_hypergeometric(
    rng: np.random.Generator, n_good: int, n_bad: int, sizes: np.ndarray
) -> np.ndarray:
    """Draw exact hypergeometric samples from a population that exceeds NumPy's size limit.

    Bernoulli sampling selects a uniformly random subset of approximately the target size. Further
    rounds add or remove units until the size is exact.
    """
    population = np.array([n_good, n_bad])
    sampled = np.zeros((len(sizes), 2), dtype=np.int64)
    while (shortfall := (sizes - sampled.sum(axis=1))[:, None]).any():
        pool = np.where(shortfall > 0, population - sampled, sampled)
        probability = abs(shortfall) / np.maximum(pool.sum(axis=1, keepdims=True), 1)
        sampled += np.sign(shortfall) * rng.binomial(pool, probability)
    return sampled[:, 0]
