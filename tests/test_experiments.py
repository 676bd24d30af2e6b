"""Tests for experiment statistics, checked against hand-computed results."""

import numpy as np
import pytest

from pulsemill.operators.experiments import (
    diagnostics,
    significance,
    units,
    variance_reduction,
)
from pulsemill.operators.ranking import tally
from pulsemill.plans import experiments, experiments_sql, inference, inference_sql
from tests.building import append_source_files, experiment, make_unit_table
from tests.comparing import (
    assert_same_rows,
    index_by_key,
    get_single_row,
    to_records,
    run_sql,
)


def test_group_assignment_matches_known_values(spark):
    users = units.assign_groups(spark.range(6).toDF("user_id"), "exp_mess_1", 4)
    rows = (
        units.assign_groups(users, "exp_1", 50, "bucket").orderBy("user_id").collect()
    )
    assert [row.assigned_group for row in rows] == [2, 0, 2, 3, 3, 3]
    assert [row.bucket for row in rows] == [22, 7, 7, 17, 9, 6]


def test_split_check_fails_on_sample_ratio_mismatch_or_overlap(spark):
    rows = [
        ("uneven", 60, 40, 0),
        ("overlap", 50, 50, 1),
        ("fair", 51, 49, 0),
        ("empty", 0, 0, 0),
    ]
    schema = (
        "experiment string, control_users long, test_users long, users_in_both long"
    )
    checks = index_by_key(
        diagnostics.split_check(spark.createDataFrame(rows, schema)), "experiment"
    )
    uneven_stats = [
        checks["uneven"][name] for name in ("chi_square", "p_value", "gap_pct")
    ]
    assert uneven_stats == pytest.approx([4, 0.0455003, 20])
    assert [name for name, check in checks.items() if check["passed"]] == ["fair"]


def test_likes_are_linearized_using_control_ctr(spark):
    units_df = make_unit_table(
        spark, [(1, 10), (3, 10)], [(4, 10)], "likes long, views long"
    )
    metrics_by_likes = index_by_key(units.with_ctr_metrics(units_df), "likes")
    assert [metrics_by_likes[likes]["linearized_likes"] for likes in (1, 3, 4)] == [
        -1,
        1,
        2,
    ]
    assert metrics_by_likes[1]["smoothed_ctr"] == pytest.approx((1 + 5 * 0.2) / 15)


def test_quantile_segments_keep_ties_in_same_tertile(spark):
    units_df = make_unit_table(spark, [1, 2, 2, 2, 2, 3, 4, 5, 6], [])
    tertile_counts = (
        diagnostics.quantile_segments(units_df, ["value"])
        .groupBy("value_segment")
        .count()
    )
    assert dict(tertile_counts.collect()) == {"low": 5, "medium": 1, "high": 3}


def test_welch_t_statistic_and_degrees_of_freedom(spark):
    result = get_single_row(
        significance.t_test(make_unit_table(spark, [1, 2, 3], [2, 4, 6]), "value")
    )
    assert (result["t_stat"], result["dof"]) == pytest.approx((1.549193, 2.941176))


def test_confidence_interval_effect_size_and_power(spark):
    control = np.arange(11.0)
    t_test_df = significance.t_test(
        make_unit_table(spark, control, control + 3), "value"
    )
    result = get_single_row(significance.with_effect_size(t_test_df))
    t_critical, std_error = 2.0859634473, 2**0.5
    assert result["dof"] == pytest.approx(20)
    assert result["ci_low"] == pytest.approx(3 - t_critical * std_error)
    assert result["ci_high"] == pytest.approx(3 + t_critical * std_error)
    assert result["cohens_d"] == pytest.approx(3 / 11**0.5)

    rng = np.random.default_rng(0)
    simulated_t = rng.normal(3 / std_error, size=400_000) / np.sqrt(
        rng.chisquare(20, 400_000) / 20
    )
    assert result["achieved_power"] == pytest.approx(
        np.mean(abs(simulated_t) > t_critical), abs=0.005
    )


@pytest.mark.parametrize("as_tally", [False, True])
def test_zero_variance_arms_return_null_statistic(spark, as_tally):
    units_df = make_unit_table(spark, [0.1] * 7, [0.3] * 3)
    units_df = tally(units_df, units_df.columns) if as_tally else units_df
    result = get_single_row(significance.t_test(units_df, "value"))
    assert result["mean_diff"] == pytest.approx(0.2)
    assert (result["control_variance"], result["t_stat"], result["p_value"]) == (
        0,
        None,
        None,
    )


@pytest.mark.parametrize(
    "test", [significance.t_test, significance.levene_test, significance.mann_whitney]
)
def test_frequency_table_matches_unit_level_result(spark, test):
    rng = np.random.default_rng(3)
    units_df = make_unit_table(spark, rng.poisson(3, 200), rng.poisson(4, 151))
    assert_same_rows(
        test(tally(units_df, units_df.columns), "value"), test(units_df, "value")
    )


def test_mann_whitney_u_matches_pairwise_count(spark):
    rng = np.random.default_rng(4)
    control = rng.integers(0, 6, 40)
    test = rng.integers(1, 7, 30)
    result = get_single_row(
        significance.mann_whitney(make_unit_table(spark, control, test), "value")
    )
    assert result["u_stat"] == sum(
        (t > c) + (t == c) / 2 for t in test for c in control
    )


def test_swapping_arms_negates_delta_method_z_statistic(spark):
    arm_a = [(1, 9), (4, 12), (0, 0), (2, 3)]
    arm_b = [(3, 8), (5, 11), (1, 1)]
    original, swapped = (
        get_single_row(
            significance.delta_method_test(
                make_unit_table(spark, *arms, "likes long, views long")
            )
        )
        for arms in ((arm_a, arm_b), (arm_b, arm_a))
    )
    assert original["z_stat"] == pytest.approx(-swapped["z_stat"])
    assert original["p_value"] == pytest.approx(swapped["p_value"])


def test_cuped_detects_effect_missed_by_unadjusted_t_test(spark):
    rng = np.random.default_rng(5)
    covariate = rng.normal(size=200)
    control, test = (
        list(
            zip(
                covariate.tolist(),
                (covariate + effect + rng.normal(0, 0.1, 200)).tolist(),
            )
        )
        for effect in (0, 0.05)
    )
    units_df = make_unit_table(spark, control, test, "x double, y double")
    pooled = index_by_key(variance_reduction.cuped_test(units_df, "y", "x"), "variant")[
        "pooled"
    ]
    assert pooled["control_theta"] == pooled["test_theta"] == pytest.approx(1, abs=0.02)
    assert (
        pooled["p_value"]
        < 0.001
        < 0.3
        < get_single_row(significance.t_test(units_df, "y"))["p_value"]
    )


def test_ctr_t_test_p_value_is_consistent_with_confidence_interval(spark, source):
    result = inference.ctr_t_test(spark, source).toArrow()
    expected = run_sql(source, inference_sql.CTR_T_STATISTICS)
    assert_same_rows(result.select(expected.column_names), expected)
    for row in to_records(result):
        if row["p_value"] is None:
            assert row["ci_low"] is row["ci_high"] is row["achieved_power"] is None
        else:
            assert (row["ci_low"] * row["ci_high"] > 0) == (row["p_value"] < 0.05)
            assert 0 <= row["achieved_power"] <= 1


def test_approx_quartiles_are_within_rank_error_bound(spark, source):
    all_units = run_sql(source, experiments_sql.EXPERIMENT_UNITS).to_pandas()
    arms = all_units.groupby(["experiment", "arm"])
    rows = to_records(experiments.approx_arm_quantiles(spark, source))
    assert len(rows) == 3 * len(arms)
    for row in rows:
        values = np.sort(arms.get_group((row["experiment"], row["arm"]))[row["metric"]])
        assert (row["users"], row["min_value"], row["max_value"]) == (
            len(values),
            *values[[0, -1]],
        )
        for name, quantile in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            ranks = np.flatnonzero(values == row[name]) + 1
            assert abs(ranks - quantile * len(values)).min() <= 0.01 * len(values) + 1


def test_readout_writes_units_and_column_profile(spark, awkward, target):
    for _ in range(2):
        readout = inference.experiment_readout(spark, awkward, target)
    expected = run_sql(awkward, experiments_sql.EXPERIMENT_UNITS)
    assert_same_rows(spark.read.parquet(f"{target}/experiment_units"), expected)
    assert_same_rows(spark.read.parquet(f"{target}/experiment_readout"), readout)
    profile = index_by_key(spark.read.parquet(f"{target}/unit_profile"), "column_name")
    assert profile["likes"]["zero_count"] == expected["likes"].to_pylist().count(0)
    assert (
        profile["linearized_likes"]["missing_count"]
        == expected["linearized_likes"].null_count
    )
    assert profile["user_id"]["duplicate_rows"] == 0


def test_readout_accepts_custom_experiment_list(spark, awkward, tmp_path):
    swapped = experiment("swapped", "ab", (2, 1), "2025-08-02", "2025-08-08")
    custom_list_path = (
        f"{append_source_files(tmp_path, experiments=[swapped])}/experiments.parquet"
    )
    readout = get_single_row(
        inference.experiment_readout(spark, awkward, experiment_list=custom_list_path)
    )
    baseline = index_by_key(
        run_sql(awkward, inference_sql.EXPERIMENT_READOUT), "experiment"
    )["ordinary"]
    assert readout["ctr_diff"] == pytest.approx(-baseline["ctr_diff"])
