"""The results of the significance tests in plain DuckDB SQL.

P-values come from integrating the densities numerically, which shares nothing with how the jobs
compute them.
"""

from pulsemill.plans.experiments_sql import (
    ALL_EXPERIMENTS_CTES,
    AB_EXPERIMENTS_CTES,
    PRE_PERIOD_COVARIATE,
    SPLIT_CHECK,
    integral_sql,
    md5_bucket_sql,
    normal_p_value_sql,
)
from pulsemill.plans.shared_sql import GENDER, LIKES, VIEWS, explode_segments_sql


def _t_p_value_sql(t: str, dof: str) -> str:
    """The two-sided t tail. With x = sqrt(dof) / tan(angle), the density is a power of a sine."""
    angle = f"atan2(sqrt({dof}), abs({t}))"
    scale = f"2 / sqrt(pi()) * exp(lgamma(({dof} + 1) / 2) - lgamma({dof} / 2))"
    # The change of variable crowds the nodes at both ends, where the integrand changes fastest.
    position = "u * u * u * (10 - 15 * u + 6 * u * u)"
    stretch = "30 * pow(u * (1 - u), 2)"
    density = f"pow(sin({angle} * {position}), {dof} - 1)"
    return f"{scale} * {angle} * {integral_sql(f'{density} * {stretch}')}"


def _per_arm_sql(aggregate: str, name: str) -> str:
    return ", ".join(
        f"{aggregate} FILTER (arm = '{arm}') AS {arm}_{name}"
        for arm in ("control", "test")
    )


def _t_tests_sql(rows: str, keys: str) -> str:
    """Moments and Welch's test of `value`; Student's test is in the columns named pooled."""
    return f"""(
    SELECT *, {_t_p_value_sql("t_stat", "dof")} AS p_value, {_t_p_value_sql("pooled_t", "pooled_dof")} AS pooled_p
    FROM (
        SELECT *, test_mean - control_mean AS mean_diff,
            control_variance / control_users AS c, test_variance / test_users AS t,
            sqrt(c + t) AS std_error,
            if(std_error > 1e-13, mean_diff / std_error, NULL) AS t_stat,
            if(
                std_error > 1e-13,
                pow(c + t, 2) / (c * c / (control_users - 1) + t * t / (test_users - 1)),
                NULL
            ) AS dof,
            if(control_users + test_users > 2, control_users + test_users - 2, NULL)::DOUBLE
                AS pooled_dof,
            sqrt((control_squares + test_squares) / pooled_dof) AS pooled_std,
            if(pooled_std > 1e-13, mean_diff / pooled_std, NULL) AS cohens_d,
            cohens_d / sqrt(1 / control_users + 1 / test_users) AS pooled_t
        FROM (
            SELECT {keys}, {_per_arm_sql("count(value)", "users")}, {_per_arm_sql("avg(value)", "mean")},
                {_per_arm_sql("var_samp(value)", "variance")},
                {_per_arm_sql("regr_sxx(value, value)", "squares")}
            FROM {rows} GROUP BY {keys}
        )
    ))"""


def _levene_sql(rows: str, keys: str) -> str:
    deviations = f"""(
        SELECT {keys}, arm, abs(value - median(value) OVER (PARTITION BY {keys}, arm)) AS value
        FROM {rows}
    )"""
    tests = _t_tests_sql(deviations, keys)
    return f"(SELECT {keys}, pooled_t * pooled_t AS levene_w, pooled_p AS levene_p FROM {tests})"


def _mann_whitney_sql(rows: str) -> str:
    """U from the test arm's sum of mid-ranks, per experiment."""
    return f"""(
    SELECT *, if(z < 0, 1, {normal_p_value_sql("z")}) AS rank_p
    FROM (
        SELECT experiment, {_per_arm_sql("count(*)", "size")},
            nullif(control_size * test_size, 0) AS pairs,
            if(
                pairs > 0,
                sum(mid_rank) FILTER (arm = 'test') - test_size * (test_size + 1) / 2,
                NULL
            ) AS u_stat,
            (abs(u_stat - pairs / 2) - 0.5)
                / nullif(sqrt(pairs / count(*) * var_samp(mid_rank)), 0) AS z
        FROM (
            SELECT *, (rank() OVER in_order + count(*) OVER in_order) / 2 AS mid_rank FROM {rows}
            WINDOW in_order AS (PARTITION BY experiment ORDER BY value)
        )
        GROUP BY experiment
    ))"""


def _linearize_sql(rows: str, keys: str) -> str:
    control = f"FILTER (arm = 'control') OVER (PARTITION BY {keys})"
    rate = f"sum(likes) {control} / nullif(sum(views) {control}, 0)"
    return f"SELECT *, likes - views * ({rate}) AS value FROM {rows}"


_ARM_SIZES_CTE = f"""
    sizes AS (
        SELECT experiment, {_per_arm_sql("count(*)", "users")}
        FROM listed LEFT JOIN units USING (experiment) GROUP BY experiment
    )"""

EXPERIMENT_READOUT = f"""
WITH {ALL_EXPERIMENTS_CTES},
scores AS (SELECT *, linearized_likes AS value FROM units),
rates AS (
    SELECT experiment, {_per_arm_sql("sum(likes)", "likes")}, {_per_arm_sql("sum(views)", "views")}
    FROM units GROUP BY experiment
)
SELECT experiment, split.control_users, split.test_users, passed AS split_ok,
    test_likes / nullif(test_views, 0) - control_likes / nullif(control_views, 0) AS ctr_diff,
    mean_diff, levene_p,
    if(levene_p >= 0.05, 'pooled', 'welch') AS method,
    if(method = 'pooled', pooled_t, tests.t_stat) AS t_stat,
    if(method = 'pooled', pooled_dof, tests.dof) AS dof,
    if(method = 'pooled', pooled_p, tests.p_value) AS p_value,
    if(method = 'pooled', pooled_p, tests.p_value) < 0.05 AS significant
FROM ({SPLIT_CHECK}) AS split
LEFT JOIN rates USING (experiment)
LEFT JOIN {_t_tests_sql("scores", "experiment")} AS tests USING (experiment)
LEFT JOIN {_levene_sql("scores", "experiment")} USING (experiment)
"""

_METRIC_NAMES = "unnest(['views', 'likes', 'ctr', 'smoothed_ctr']) AS metric"
_METRICS_CTE = f"""
    metrics AS (
        SELECT *, {_METRIC_NAMES}, unnest([views, likes, ctr, smoothed_ctr]) AS value FROM units
    )"""

VARIANCE_CHECK = f"""
WITH {AB_EXPERIMENTS_CTES}, {_ARM_SIZES_CTE}, {_METRICS_CTE}
SELECT experiment, metric, wanted.control_users, wanted.test_users,
    control_mean, test_mean, control_variance, test_variance,
    levene_w, levene_p, levene_p >= 0.05 AS equal_variances
FROM (SELECT *, {_METRIC_NAMES} FROM sizes) AS wanted
LEFT JOIN {_t_tests_sql("metrics", "experiment, metric")} USING (experiment, metric)
LEFT JOIN {_levene_sql("metrics", "experiment, metric")} USING (experiment, metric)
"""

# The columns of the CTR t-test that need no inverse distribution function.
CTR_T_STATISTICS = f"""
WITH {AB_EXPERIMENTS_CTES}, {_METRICS_CTE}
SELECT experiment, metric, mean_diff, t_stat, dof, p_value, cohens_d
FROM (SELECT experiment, unnest(['ctr', 'smoothed_ctr']) AS metric FROM listed)
LEFT JOIN {_t_tests_sql("metrics", "experiment, metric")} USING (experiment, metric)
"""

MANN_WHITNEY_TEST = f"""
WITH {AB_EXPERIMENTS_CTES}, {_ARM_SIZES_CTE}
SELECT experiment, control_users, test_users, u_stat, rank_p AS p_value,
    u_stat / pairs AS common_language, 2 * common_language - 1 AS rank_biserial
FROM sizes LEFT JOIN {_mann_whitney_sql("(SELECT *, ctr AS value FROM units)")} USING (experiment)
"""

DELTA_METHOD_TEST = f"""
WITH {AB_EXPERIMENTS_CTES},
rates AS (
    SELECT experiment, arm, avg(likes) AS x, nullif(avg(views), 0) AS y,
        (
            var_samp(likes) / pow(y, 2)
                - 2 * x * covar_samp(likes, views) / pow(y, 3)
                + x * x * var_samp(views) / pow(y, 4)
        ) / count(*) AS variance
    FROM units GROUP BY experiment, arm
),
compared AS (
    SELECT experiment, {_per_arm_sql("max(x / y)", "ctr")}, test_ctr - control_ctr AS ctr_diff,
        if(count(variance) = 2, sqrt(if(sum(variance) > 1e-15, sum(variance), 0)), NULL)
            AS std_error,
        ctr_diff / nullif(std_error, 0) AS z_stat
    FROM listed LEFT JOIN rates USING (experiment) GROUP BY experiment
)
SELECT *, {normal_p_value_sql("z_stat")} AS p_value FROM compared
"""

BUCKET_CTR = f"""
WITH {AB_EXPERIMENTS_CTES}
SELECT experiment, arm, bucket, sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views,
    sum(likes) / nullif(sum(views), 0) AS ctr
FROM (SELECT *, {md5_bucket_sql("exp_1", 50)} AS bucket FROM units)
GROUP BY experiment, arm, bucket
"""

BUCKET_TESTS = f"""
WITH {AB_EXPERIMENTS_CTES},
buckets AS (SELECT experiment, arm, ctr AS value FROM ({BUCKET_CTR}) WHERE views > 0)
SELECT experiment,
    coalesce(control_users, 0) AS control_buckets, coalesce(test_users, 0) AS test_buckets,
    mean_diff, levene_p, t_stat, dof, p_value AS welch_p, u_stat, rank_p AS mann_whitney_p
FROM listed
LEFT JOIN {_t_tests_sql("buckets", "experiment")} USING (experiment)
LEFT JOIN {_levene_sql("buckets", "experiment")} USING (experiment)
LEFT JOIN {_mann_whitney_sql("buckets")} USING (experiment)
"""

CUMULATIVE_PVALUE = f"""
WITH {ALL_EXPERIMENTS_CTES},
so_far AS (
    SELECT experiment, days.date, arm, user_id, {VIEWS} AS views, {LIKES} AS likes
    FROM (SELECT DISTINCT experiment, date FROM arm_rows) AS days JOIN arm_rows USING (experiment)
    WHERE arm_rows.date <= days.date
    GROUP BY ALL
),
scores AS ({_linearize_sql("so_far", "experiment, date")}),
sizes AS (SELECT experiment, date, {_per_arm_sql("count(*)", "users")} FROM so_far GROUP BY ALL),
tests AS (
    SELECT experiment, date, mean_diff, t_stat, dof, p_value
    FROM {_t_tests_sql("scores", "experiment, date")}
    WHERE control_users >= 2 AND test_users >= 2
)
SELECT * FROM sizes LEFT JOIN tests USING (experiment, date)
"""

EXPERIMENT_BY_SEGMENT = f"""
WITH {ALL_EXPERIMENTS_CTES},
segment_units AS (
    SELECT experiment, dimension, segment, arm, user_id, {VIEWS} AS views, {LIKES} AS likes
    FROM (SELECT *, {explode_segments_sql("os", "source", "country", "city")} FROM arm_rows)
    GROUP BY ALL
),
scores AS ({_linearize_sql("segment_units", "experiment, dimension, segment")})
SELECT experiment, dimension, segment, control_users, test_users, mean_diff,
    if(std_error >= 1e-9, t_stat, NULL) AS t_stat,
    if(std_error >= 1e-9, dof, NULL) AS dof,
    if(std_error >= 1e-9, p_value, NULL) AS p_value
FROM {_t_tests_sql("scores", "experiment, dimension, segment")}
WHERE control_users >= 2 AND test_users >= 2
"""

POST_STRATIFIED_MEAN = f"""
WITH {AB_EXPERIMENTS_CTES},
weights AS (
    SELECT {GENDER} AS stratum,
        count(DISTINCT user_id) / sum(count(DISTINCT user_id)) OVER () AS weight
    FROM feed GROUP BY 1
),
stratified AS (
    SELECT experiment, arm, ctr, {GENDER} AS stratum,
        count(*) OVER (PARTITION BY experiment, arm, stratum) AS peers
    FROM units JOIN profiles USING (experiment, arm, user_id)
)
SELECT experiment, arm, count(*) AS users, avg(ctr) AS raw_mean,
    sum(ctr * weight / peers) AS stratified_mean
FROM stratified JOIN weights USING (stratum)
GROUP BY experiment, arm
"""

CUPED_TEST = f"""
WITH {AB_EXPERIMENTS_CTES},
paired AS (
    SELECT experiment, arm, ctr AS y, hist_ctr AS x
    FROM units JOIN ({PRE_PERIOD_COVARIATE}) USING (experiment, arm, user_id)
),
own_fits AS (
    SELECT experiment, arm,
        if(min(x) = max(x), 0, covar_samp(x, y) / var_pop(x)) AS own_theta,
        if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
    FROM paired GROUP BY ALL
),
shared_fits AS (
    SELECT experiment, if(min(x) = max(x), 0, regr_slope(y, x)) AS shared_theta
    FROM paired GROUP BY ALL
),
adjusted AS (
    SELECT *, y - theta * x AS value
    FROM (
        SELECT *,
            unnest(['per_arm', 'pooled']) AS variant, unnest([own_theta, shared_theta]) AS theta
        FROM paired JOIN own_fits USING (experiment, arm) JOIN shared_fits USING (experiment)
    )
),
fits AS (
    SELECT experiment, variant, {_per_arm_sql("max(own_theta)", "own")},
        if(variant = 'pooled', max(shared_theta), control_own) AS control_theta,
        if(variant = 'pooled', max(shared_theta), test_own) AS test_theta,
        {_per_arm_sql("max(correlation)", "corr")}
    FROM adjusted GROUP BY experiment, variant
)
SELECT experiment, variant, control_theta, test_theta, control_corr, test_corr,
    mean_diff, levene_p, t_stat, dof, p_value
FROM (SELECT experiment, unnest(['per_arm', 'pooled']) AS variant FROM listed)
LEFT JOIN fits USING (experiment, variant)
LEFT JOIN {_t_tests_sql("adjusted", "experiment, variant")} USING (experiment, variant)
LEFT JOIN {_levene_sql("adjusted", "experiment, variant")} USING (experiment, variant)
"""
