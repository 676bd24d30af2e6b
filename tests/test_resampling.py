"""Test the resampling jobs against unit-level NumPy reference implementations."""

from itertools import combinations
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import desc

from pulsemill.operators.experiments import ordered_replicates as ordered
from pulsemill.operators.experiments import replicates, resampling
from pulsemill.operators.experiments.replicates import BOOTSTRAP, PERMUTATION, POISSON
from pulsemill.plans import experiments_sql, inference, inference_sql
from tests.building import make_unit_table
from tests.comparing import assert_same_rows, index_by_key, get_single_row, run_sql

N_RESAMPLES = 20_000
NORMAL = NormalDist()
AB_PHASE_FILTER = (
    "experiment IN (SELECT experiment FROM experiments WHERE phase = 'ab')"
)


@pytest.fixture(scope="module")
def trials(sample):
    """Return the control and test units of each A/B-phase experiment in the sample data."""
    query = f"FROM ({experiments_sql.EXPERIMENT_UNITS}) WHERE {AB_PHASE_FILTER} ORDER BY ALL"
    experiments = run_sql(sample, query).to_pandas().groupby("experiment")
    return {
        name: [arm for _, arm in units.groupby("arm")] for name, units in experiments
    }


@pytest.fixture
def rng():
    return np.random.default_rng(11)


def bootstrap_samples(rng, values):
    return np.asarray(values)[rng.integers(0, len(values), (N_RESAMPLES, len(values)))]


def permute_groups(rng, control, test):
    pooled = np.concatenate([control, test])
    shuffled = pooled[rng.random((N_RESAMPLES, len(pooled))).argsort(axis=1)]
    return shuffled[:, : len(control)], shuffled[:, len(control) :]


def welch_p(control, test):
    """Return the Welch's t-test p-value for each row.

    Uses a normal approximation to the t-distribution, which is close at these sample sizes.
    """
    mean_vars = [arm.var(axis=1, ddof=1) / arm.shape[1] for arm in (control, test)]
    t = abs(test.mean(axis=1) - control.mean(axis=1)) / np.sqrt(sum(mean_vars))
    dof = sum(mean_vars) ** 2 / sum(
        v**2 / (arm.shape[1] - 1) for v, arm in zip(mean_vars, (control, test))
    )
    z = t * (1 - 1 / (4 * dof)) / np.sqrt(1 + t * t / (2 * dof))
    return np.array([2 * NORMAL.cdf(-value) for value in z])


@pytest.mark.parametrize("rows_per_block", [replicates.ROWS_PER_BLOCK, 3])
@pytest.mark.parametrize("scheme", [BOOTSTRAP, POISSON, PERMUTATION])
def test_replicate_sums_match_exact_moments_for_any_block_size(
    spark, rng, scheme, rows_per_block
):
    control = rng.poisson(4, 60)
    test = rng.poisson(9, 40)
    units_df = make_unit_table(spark, control, test)
    terms = {"users": "1", "total": "value"}
    sums = replicates.replicate_sums(
        units_df, terms, ["experiment"], scheme, 6_001, rows_per_block=rows_per_block
    ).toPandas()
    pooled = np.concatenate([control, test])
    mean, variance = {
        BOOTSTRAP: (test.sum(), 40 * test.var()),
        POISSON: (test.sum(), (test**2).sum()),
        PERMUTATION: (40 * pooled.mean(), 40 * 60 / 99 * pooled.var()),
    }[scheme]
    assert sorted(sums.replicate) == list(range(6_001))
    assert sums.test_total.mean() == pytest.approx(
        mean, abs=4 * (variance / 6_001) ** 0.5
    )
    assert sums.test_total.var() == pytest.approx(variance, rel=0.08)
    if scheme != POISSON:
        assert (set(sums.control_users), set(sums.test_users)) == ({60}, {40})
    if scheme == PERMUTATION:
        assert set(sums.control_total + sums.test_total) == {pooled.sum()}


def test_replicates_depend_on_seed_but_not_partitioning(spark, rng):
    units_df = make_unit_table(spark, rng.poisson(4, 50), rng.poisson(5, 50))

    def compute_sums(df, seed):
        terms = {"total": "value"}
        return replicates.replicate_sums(
            df, terms, ["experiment"], BOOTSTRAP, 700, seed, 5
        )

    assert_same_rows(
        compute_sums(units_df.repartition(7), 1),
        compute_sums(units_df.orderBy(desc("value")), 1),
    )
    assert not compute_sums(units_df, 1).exceptAll(compute_sums(units_df, 2)).isEmpty()


@pytest.mark.parametrize(
    ("units", "limit"), [([5, 0, 9, 2], 1), ([3 * 10**9, 7, 8 * 10**9], 10**9)]
)
def test_hypergeometric_sampling_is_exact_beyond_numpy_limit(rng, units, limit):
    units = np.array(units)
    total = int(units.sum())
    size = int(units.sum()) // 3
    draws = replicates.draw_without_replacement(
        rng, units, np.full(N_RESAMPLES, size), limit
    )
    proportion = units[0] / total
    variance = size * proportion * (1 - proportion) * (total - size) / (total - 1)
    assert (
        (draws.sum(axis=1) == size).all()
        and (draws >= 0).all()
        and (draws <= units).all()
    )
    assert draws[:, 0].mean() == pytest.approx(
        size * proportion, abs=4 * (variance / N_RESAMPLES) ** 0.5
    )
    assert draws[:, 0].var() == pytest.approx(variance, rel=0.05)


def test_permutation_p_value_matches_exact_test(spark):
    control = [0.1, 0.1, 0.2, 0.3, 0.7]
    test = [0.2, 0.3, 0.6, 0.7]
    pooled = np.array(control + test)
    differences = [
        abs(pooled[list(test_indices)].mean() - np.delete(pooled, test_indices).mean())
        for test_indices in combinations(range(9), 4)
    ]
    exact_p = np.mean(
        np.array(differences) >= abs(np.mean(test) - np.mean(control)) - 1e-12
    )
    result = get_single_row(
        resampling.permutation_test(make_unit_table(spark, control, test), "value")
    )
    assert result["p_value"] == pytest.approx(exact_p, abs=0.02)


def bca_interval(rng, control, test):
    """Compute the BCa interval of the mean difference using an explicit leave-one-out jackknife."""
    draws = bootstrap_samples(rng, test).mean(axis=1) - bootstrap_samples(
        rng, control
    ).mean(axis=1)
    bias = NORMAL.inv_cdf(np.mean(draws < test.mean() - control.mean()))
    influence = []
    for arm, sign in ((control, -1), (test, 1)):
        jackknife_means = sign * np.array(
            [np.delete(arm, i).mean() for i in range(len(arm))]
        )
        influence.extend(
            (len(arm) - 1) / len(arm) * (jackknife_means.mean() - jackknife_means)
        )
    acceleration = np.sum(np.power(influence, 3)) / (
        6 * np.sum(np.square(influence)) ** 1.5
    )
    shifted_z = [bias + NORMAL.inv_cdf(level) for level in (0.025, 0.975)]
    return np.quantile(
        draws, [NORMAL.cdf(bias + z / (1 - acceleration * z)) for z in shifted_z]
    )


def test_bca_interval_adjusts_for_skew(spark, rng):
    control = rng.normal(size=60)
    test = rng.lognormal(0, 2, 60)
    result = get_single_row(
        resampling.bootstrap_mean_diff(make_unit_table(spark, control, test), "value")
    )
    expected = pytest.approx(
        bca_interval(rng, control, test), abs=0.25 * result["std_error"]
    )
    assert [result["ci_low"], result["ci_high"]] == expected
    assert result["ci_high"] - result["mean_diff"] > 1.3 * (
        result["mean_diff"] - result["ci_low"]
    )


def test_mean_ctr_bootstrap_matches_reference(spark, sample, trials, rng):
    results = index_by_key(inference.bootstrap_mean_diff(spark, sample), "experiment")
    for name, arms in trials.items():
        control, test = (arm.ctr.to_numpy() for arm in arms)
        std_error = np.sqrt(sum(arm.var(ddof=1) / len(arm) for arm in (control, test)))
        row = results[name]
        assert row["mean_diff"] == pytest.approx(test.mean() - control.mean())
        assert row["std_error"] == pytest.approx(std_error)
        expected = pytest.approx(bca_interval(rng, control, test), abs=0.25 * std_error)
        assert [row["ci_low"], row["ci_high"]] == expected


@pytest.mark.parametrize(
    "job", [inference.bootstrap_ratio_diff, inference.poisson_bootstrap]
)
def test_pooled_ctr_bootstrap_matches_reference(spark, sample, trials, rng, job):
    def resample_ctr(arm):
        if job is inference.poisson_bootstrap:
            totals = (
                rng.poisson(1, (N_RESAMPLES, len(arm)))
                @ arm[["likes", "views"]].to_numpy()
            )
        else:
            totals = bootstrap_samples(rng, arm[["likes", "views"]]).sum(axis=1)
        return totals[:, 0] / totals[:, 1]

    results = index_by_key(job(spark, sample), "experiment")
    for name, (control, test) in trials.items():
        draws = resample_ctr(test) - resample_ctr(control)
        row = results[name]
        low, high = np.quantile(draws, [0.025, 0.975])
        observed = (
            test.likes.sum() / test.views.sum()
            - control.likes.sum() / control.views.sum()
        )
        assert row["ctr_diff"] == pytest.approx(observed)
        assert [row["ci_low"], row["ci_high"]] == pytest.approx(
            [low, high], abs=(high - low) / 20
        )
        if job is inference.poisson_bootstrap:
            assert row["diff_std"] == pytest.approx(draws.std(), rel=0.05)
        else:
            assert row["significant"] == (row["ci_low"] * row["ci_high"] > 0)


def test_mean_ctr_permutation_matches_reference(spark, sample, trials, rng):
    results = index_by_key(inference.permutation_test(spark, sample), "experiment")
    for name, (control, test) in trials.items():
        control_draws, test_draws = permute_groups(rng, control.ctr, test.ctr)
        observed = test.ctr.mean() - control.ctr.mean()
        expected = np.mean(
            abs(test_draws.mean(axis=1) - control_draws.mean(axis=1)) >= abs(observed)
        )
        assert results[name]["mean_diff"] == pytest.approx(observed)
        assert results[name]["p_value"] == pytest.approx(expected, abs=0.025)


def test_aa_p_values_match_unit_level_permutation(spark, sample, trials, rng):
    results = index_by_key(
        inference.aa_false_positive_rate(spark, sample), "experiment", "bin"
    )
    for name, arms in trials.items():
        permuted = permute_groups(rng, *(arm[["likes", "views"]] for arm in arms))
        control_ctr = (
            permuted[0][..., 0].sum(axis=1) / permuted[0][..., 1].sum(axis=1)
        )[:, None]
        p = welch_p(*(arm[..., 0] - control_ctr * arm[..., 1] for arm in permuted))
        bins = [results[name, edge] for edge in range(1, 31)]
        expected = [np.mean(p <= edge / 30) for edge in range(1, 31)]
        assert [row["ecdf"] for row in bins] == pytest.approx(expected, abs=0.025)
        assert sum(row["density"] for row in bins) == pytest.approx(30)
        assert bins[0]["false_positive_rate"] == pytest.approx(
            np.mean(p < 0.05), abs=0.01
        )


def test_experiment_sizing_matches_reference(spark, sample, trials, rng, target):
    results = index_by_key(
        inference.experiment_sizing(spark, sample, target), "experiment"
    )
    for name, (control, test) in trials.items():
        effect = 0.01 * control.views.mean()
        row = results[name]
        control_draws, test_draws = (
            bootstrap_samples(rng, arm.linearized_likes) for arm in (control, test)
        )
        p = welch_p(control_draws, test_draws + effect)
        estimates = test_draws.mean(axis=1) + effect - control_draws.mean(axis=1)
        assert (row["control_users"], row["test_users"]) == (len(control), len(test))
        assert row["mde_linearized"] == pytest.approx(effect)
        assert row["power"] == pytest.approx(np.mean(p < 0.05), abs=0.03)
        assert row["mean_p_value"] == pytest.approx(p.mean(), abs=0.03)
        assert row["effect_std"] == pytest.approx(estimates.std(), rel=0.05)
        assert row["mean_effect"] == pytest.approx(
            estimates.mean(), abs=estimates.std() / 10
        )
    split_check_df = spark.read.parquet(f"{target}/split_check")
    assert_same_rows(split_check_df, run_sql(sample, experiments_sql.SPLIT_CHECK))
    baseline_users_sql = (
        "SELECT DISTINCT user_id FROM feed_actions WHERE time < TIMESTAMP '2025-07-26'"
    )
    baseline_df = spark.read.parquet(f"{target}/baseline_ctr")
    assert_same_rows(baseline_df.select("user_id"), run_sql(sample, baseline_users_sql))


def test_degenerate_experiments_return_nulls_without_raising(spark, awkward):
    def run_job(job):
        return index_by_key(job(spark, awkward, replicates=200), "experiment")

    null_column_by_job = {
        inference.experiment_sizing: "power",
        inference.bootstrap_mean_diff: "ci_low",
        inference.bootstrap_ratio_diff: "significant",
        inference.poisson_bootstrap: "diff_std",
    }
    for job, column in null_column_by_job.items():
        rows = run_job(job)
        assert rows["ordinary"][column] is not None
        assert {
            rows[name][column] for name in ("nobody", "one_arm", "no_control_views")
        } == {None}
    permutation_rows = run_job(inference.permutation_test)
    assert (
        permutation_rows["nobody"]["test_users"],
        permutation_rows["one_arm"]["p_value"],
    ) == (0, None)
    assert permutation_rows["no_control_views"]["p_value"] == 1


def test_power_equals_alpha_for_centered_arms_with_zero_effect(spark, rng):
    units_df = make_unit_table(spark, rng.normal(0, 1, 300), rng.normal(2, 1, 300))
    zero_effect_df = spark.createDataFrame(
        [("trial", 0.0)], "experiment string, effect double"
    )
    result = get_single_row(
        resampling.estimate_power(units_df, "value", zero_effect_df, center=True)
    )
    assert result["power"] == pytest.approx(0.05, abs=0.01)


def test_method_comparison_matches_individual_tests(spark, awkward):
    actual = index_by_key(
        inference.experiment_test_comparison(spark, awkward), "experiment", "method"
    )

    def run_reference(query, condition="true"):
        return run_sql(
            awkward, f"FROM ({query}) WHERE {AB_PHASE_FILTER} AND {condition}"
        )

    t_test_sql = inference_sql.CTR_T_STATISTICS
    bucket_results = run_reference(inference_sql.BUCKET_TESTS)
    p_value_methods = {
        "welch_ctr": (
            run_reference(t_test_sql, "metric = 'ctr'"),
            "mean_diff",
            "p_value",
        ),
        "welch_smoothed_ctr": (
            run_reference(t_test_sql, "metric <> 'ctr'"),
            "mean_diff",
            "p_value",
        ),
        "linearized": (
            run_reference(inference_sql.EXPERIMENT_READOUT),
            "mean_diff",
            "p_value",
        ),
        "delta": (
            run_reference(inference_sql.DELTA_METHOD_TEST),
            "ctr_diff",
            "p_value",
        ),
        "mann_whitney": (
            run_reference(inference_sql.MANN_WHITNEY_TEST),
            "rank_biserial",
            "p_value",
        ),
        "bucket_welch": (bucket_results, "mean_diff", "welch_p"),
        "bucket_mann_whitney": (bucket_results, "mean_diff", "mann_whitney_p"),
        "cuped": (
            run_reference(inference_sql.CUPED_TEST, "variant = 'per_arm'"),
            "mean_diff",
            "p_value",
        ),
        "permutation": (
            inference.permutation_test(spark, awkward),
            "mean_diff",
            "p_value",
        ),
    }
    interval_methods = {
        "bootstrap_mean": (inference.bootstrap_mean_diff(spark, awkward), "mean_diff"),
        "bootstrap_ratio": (inference.bootstrap_ratio_diff(spark, awkward), "ctr_diff"),
        "poisson": (inference.poisson_bootstrap(spark, awkward), "ctr_diff"),
    }
    expected = {}
    for method, (table, estimate_col, p_value_col) in p_value_methods.items():
        for name, row in index_by_key(table, "experiment").items():
            p = row[p_value_col]
            expected[name, method] = [
                row[estimate_col],
                p,
                None,
                None,
                None if p is None else p < 0.05,
            ]
    for method, (table, estimate_col) in interval_methods.items():
        for name, row in index_by_key(table, "experiment").items():
            low, high = row["ci_low"], row["ci_high"]
            significant = None if low is None else low * high > 0
            expected[name, method] = [row[estimate_col], None, low, high, significant]
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        assert list(row.values())[2:] == pytest.approx(expected[key]), key


def test_unrelated_experiment_does_not_affect_replicates(spark, rng):
    trial_df = make_unit_table(spark, rng.poisson(4, 50), rng.poisson(5, 50))
    unrelated_df = spark.range(400).selectExpr(
        "'other'", "if(id < 200, 'control', 'test')", "double(id)"
    )
    group_cols = ["experiment"]
    terms = {"total": "value"}
    rank_terms = ordered.RANK_TERMS
    for resample in (
        lambda df: replicates.replicate_sums(
            df, terms, group_cols, PERMUTATION, 200, 0, 8
        ),
        lambda df: replicates.replicate_sums(
            df, terms, group_cols, BOOTSTRAP, 200, 0, 8
        ),
        lambda df: ordered.ordered_replicate_sums(
            df, "value", rank_terms, group_cols, 200, 0, 8
        ),
    ):
        assert_same_rows(
            resample(trial_df.union(unrelated_df)).where("experiment = 'trial'"),
            resample(trial_df),
        )


@pytest.mark.parametrize("groups", [2, 20])
def test_block_count_scales_linearly_with_groups(spark, groups):
    units_df = spark.range(groups * 100).selectExpr(
        "id div 100 AS g", "'test' AS arm", "id AS value"
    )
    assert (
        replicates._build_blocks(
            units_df, {"total": "value"}, ["g"], BOOTSTRAP, 25
        ).count()
        == 4 * groups
    )


def mann_whitney_u(control, test):
    """Return the test arm's U statistic (ties count as half) and the tie correction for each row."""
    u_stats, tie_terms = [], []
    for control_row, test_row in zip(np.sort(control), test):
        u_stats.append(
            (
                np.searchsorted(control_row, test_row)
                + np.searchsorted(control_row, test_row, "right")
            ).sum()
            / 2
        )
        counts = np.unique(np.concatenate([control_row, test_row]), return_counts=True)[
            1
        ]
        tie_terms.append((counts**3 - counts).sum())
    return np.array(u_stats), np.array(tie_terms)


@pytest.mark.parametrize("rows_per_block", [replicates.ROWS_PER_BLOCK, 3])
def test_ranks_and_quantiles_match_reference_for_any_block_size(
    spark, rng, rows_per_block
):
    control = rng.poisson(6, 40)
    test = rng.poisson(9, 30)
    terms = ordered.RANK_TERMS | ordered.per_arm_terms({"q": ordered.quantile(0.3)})
    sums = ordered.ordered_replicate_sums(
        make_unit_table(spark, control, test),
        "value",
        terms,
        ["experiment"],
        6_001,
        0,
        rows_per_block,
    ).toPandas()
    sums = sums.set_index("replicate").sort_index()[["wins", "ties", "test_q"]]

    def compute_reference(control, test):
        return np.column_stack(
            [*mann_whitney_u(control, test), np.quantile(test, 0.3, axis=1)]
        )

    assert list(sums.index) == list(range(ordered.OBSERVED_REPLICATE, 6_001))
    assert sums.iloc[0].to_numpy() == pytest.approx(
        compute_reference(control[None], test[None])[0]
    )
    expected = compute_reference(
        bootstrap_samples(rng, control), bootstrap_samples(rng, test)
    )
    assert sums[1:].mean().to_numpy() == pytest.approx(expected.mean(axis=0), rel=0.02)
    assert sums[1:].std().to_numpy() == pytest.approx(expected.std(axis=0), rel=0.08)


def test_quartile_and_std_intervals_match_reference(spark, sample, trials, rng):
    results = index_by_key(
        inference.bootstrap_by_statistic(spark, sample), "experiment", "statistic"
    )

    def compute_stats(values):
        quartiles = np.quantile(values, [0.25, 0.5, 0.75], axis=-1)
        return np.array([*quartiles, np.std(values, axis=-1, ddof=1)])

    for name, arms in trials.items():
        control, test = (arm.ctr.to_numpy() for arm in arms)
        diffs = compute_stats(bootstrap_samples(rng, test)) - compute_stats(
            bootstrap_samples(rng, control)
        )
        for i, statistic in enumerate(["q25", "median", "q75", "std"]):
            row = results[name, statistic]
            assert row["control_value"] == pytest.approx(compute_stats(control)[i])
            assert row["test_value"] == pytest.approx(compute_stats(test)[i])
            assert row["difference"] == row["test_value"] - row["control_value"]
            bounds = np.quantile(diffs[i], [0.015, 0.035, 0.965, 0.985])
            assert bounds[0] - 1e-9 <= row["ci_low"] <= bounds[1] + 1e-9
            assert bounds[2] - 1e-9 <= row["ci_high"] <= bounds[3] + 1e-9


def test_power_by_test_matches_reference(spark, sample, trials, rng):
    results = index_by_key(
        inference.power_by_test(spark, sample), "experiment", "method"
    )
    for name, (control, test) in trials.items():
        effect = 0.01 * control.views.mean()
        draws = (
            bootstrap_samples(rng, control.linearized_likes),
            bootstrap_samples(rng, test.linearized_likes) + effect,
        )
        u_stats, tie_terms = mann_whitney_u(*draws)
        n_pairs = len(control) * len(test)
        n = len(control) + len(test)
        z = (abs(u_stats - n_pairs / 2) - 0.5) / np.sqrt(
            n_pairs / 12 * (n + 1 - tie_terms / n / (n - 1))
        )
        mann_whitney_p = np.array([min(2 * NORMAL.cdf(-value), 1) for value in z])
        for method, p in {
            "welch": welch_p(*draws),
            "mann_whitney": mann_whitney_p,
        }.items():
            row = results[name, method]
            assert row["mde_linearized"] == pytest.approx(effect)
            assert row["power"] == pytest.approx(np.mean(p < 0.05), abs=0.03)
            assert row["mean_p_value"] == pytest.approx(p.mean(), abs=0.03)
            assert row["sufficient"] == (row["power"] > 0.8)


def test_pooled_t_test_overstates_power_when_smaller_arm_has_higher_variance(
    spark, rng
):
    control = rng.normal(0, 1, 300)
    test = rng.normal(0, 4, 60)
    control = control - control.mean()
    test = test - test.mean()
    units_df = make_unit_table(spark, control, test)
    effects_df = spark.createDataFrame(
        [("trial", 0.8)], "experiment string, effect double"
    )
    draws = bootstrap_samples(rng, control), bootstrap_samples(rng, test) + 0.8
    pooled_variance = (
        299 * draws[0].var(axis=1, ddof=1) + 59 * draws[1].var(axis=1, ddof=1)
    ) / 358
    t = (draws[1].mean(axis=1) - draws[0].mean(axis=1)) / np.sqrt(
        pooled_variance * (1 / 300 + 1 / 60)
    )
    expected = {
        "welch": np.mean(welch_p(*draws) < 0.05),
        "pooled": np.mean(abs(t) > 1.9666),
    }
    assert expected["pooled"] > expected["welch"] + 0.2

    results = index_by_key(
        resampling.estimate_power_by_test(units_df, "value", effects_df), "method"
    )
    for method, power in expected.items():
        single_method_df = resampling.estimate_power(
            units_df, "value", effects_df, pooled=method == "pooled"
        )
        assert get_single_row(single_method_df)["power"] == pytest.approx(
            power, abs=0.03
        )
        assert results[method]["power"] == pytest.approx(power, abs=0.03)


def test_degenerate_experiments_return_rows_with_null_power_and_interval(
    spark, awkward
):
    power = index_by_key(
        inference.power_by_test(spark, awkward, replicates=50), "experiment", "method"
    )
    assert len(power) == 7 * 3
    for name in ("one_arm", "no_control_views", "nobody"):
        assert (
            power[name, "pooled"]["power"]
            is power[name, "pooled"]["sufficient"]
            is None
        )
    intervals_df = inference.bootstrap_by_statistic(spark, awkward, replicates=50)
    rows = index_by_key(intervals_df, "experiment", "statistic")
    assert list(rows["no_control_views", "median"].values())[2:] == [
        0,
        0,
        0,
        None,
        None,
    ]
    assert list(rows["no_control_views", "std"].values())[2:] == [None] * 5
    assert rows["one_arm", "std"]["control_value"] > 0
    assert rows["one_arm", "q25"]["test_value"] is None
