"""Tests for exact order statistics, joins and data profiling, above and below size thresholds."""

import random
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pytest

from pulsemill.operators import quality, ranking
from pulsemill.operators.combine import salted_join, with_group_stats
from tests.comparing import assert_same_rows, index_by_key


@pytest.fixture(scope="module")
def groups():
    """Return skewed groups: a large group with many ties, a null key and a single-value group."""
    rng = random.Random(1)
    large_group = [
        rng.choice([0.0, rng.gauss(0, 1), float(rng.randrange(9))])
        for _ in range(1_500)
    ]
    return {"large": large_group, None: [2.0, -1.0, 2.0, 7.5], "single": [3.0]}


@pytest.fixture(scope="module")
def values(spark, groups):
    rows = [
        (key, value) for key, numbers in groups.items() for value in [*numbers, None]
    ]
    return spark.createDataFrame(rows, "key string, value double")


@pytest.mark.parametrize("limit", [ranking.MAX_WINDOW_ROWS, 40])
def test_running_counts(values, groups, limit):
    counts_df = ranking.tally(values.dropna(subset="value"), ["key", "value"])
    running_df = ranking.with_running_count(
        counts_df, ["key"], "value", max_window_rows=limit
    )
    rows = index_by_key(running_df, "key", "value")
    for key, numbers in groups.items():
        distinct, frequencies = np.unique(numbers, return_counts=True)
        for value, below in zip(distinct, accumulate(frequencies, initial=0)):
            assert (rows[key, value]["below"], rows[key, value]["total"]) == (
                below,
                len(numbers),
            )


@pytest.mark.parametrize("limit", [ranking.MAX_WINDOW_ROWS, 40])
@pytest.mark.parametrize("method", ["linear", "lower"])
def test_exact_quantiles(values, groups, method, limit):
    quantiles_df = ranking.exact_quantiles(
        values, "value", ranking.QUARTILES, ["key"], method == "linear", limit
    )
    for key, row in index_by_key(quantiles_df, "key").items():
        expected = np.quantile(groups[key], [0.25, 0.5, 0.75], method=method)
        assert [row[name] for name in ranking.QUARTILES] == pytest.approx(expected)


@pytest.mark.parametrize(("width", "hinted"), [(10, True), (2_000, False)])
def test_group_stats_broadcast_depends_on_byte_size(
    values, groups, limit_broadcasts, width, hinted
):
    limit_broadcasts(5_000)
    stats_df = (
        values.groupBy("key").count().selectExpr("*", f"repeat('x', {width}) AS label")
    )
    joined_df = with_group_stats(values, stats_df, ["key"])
    assert (
        "broadcast" in joined_df._jdf.queryExecution().analyzed().toString()
    ) == hinted
    group_sizes = {tuple(row) for row in joined_df.select("key", "count").collect()}
    assert group_sizes == {(key, len(numbers) + 1) for key, numbers in groups.items()}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS user_id", "id % 700 AS post"
    )
    lookup_df = spark.range(0, 60, 2).selectExpr("id AS user_id", "-id AS detail")
    salted_df = salted_join(skewed_df, lookup_df, ["user_id"], "post", how)
    assert_same_rows(salted_df, skewed_df.join(lookup_df, "user_id", how))


def test_profile_is_exact_for_any_column_type_and_name(spark):
    large_id = 2**60
    rows = [
        (large_id, -1.5, "b", Decimal("0.0"), True, None),
        (large_id + 1, 0.0, "a", Decimal("2.5"), True, None),
        (large_id + 2, 4.5, "", None, None, None),
        (large_id + 2, 4.5, "", None, None, None),
        (None, None, "a", Decimal("2.5"), False, None),
    ]
    schema = "id bigint, `a.b` double, frequency string, d decimal(3, 1), flag boolean, gap int"
    profile = index_by_key(
        quality.profile_table(spark.createDataFrame(rows, schema)), "column_name"
    )

    def get_stats(column, *stat_names):
        return tuple(profile[column][name] for name in stat_names)

    assert get_stats("id", "distinct_count", "duplicate_count", "duplicate_rows") == (
        3,
        1,
        1,
    )
    assert get_stats("a.b", "zero_count", "negative_count", "q50", "top_value") == (
        1,
        1,
        2.25,
        None,
    )
    assert profile["a.b"]["std_value"] == pytest.approx(
        np.std([-1.5, 0, 4.5, 4.5], ddof=1)
    )
    assert get_stats("frequency", "top_value", "top_count", "zero_count") == (
        "",
        2,
        None,
    )
    assert get_stats("d", "zero_count", "max_value") == (1, 2.5)
    assert get_stats("flag", "distinct_count", "mean_value", "top_value") == (
        2,
        None,
        None,
    )
    assert get_stats("gap", "missing_count", "zero_count", "q25") == (5, 0, None)
