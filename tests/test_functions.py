"""Tests for column expressions against known values."""

import hashlib
import math
from datetime import date, datetime, timedelta
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col

from pulsemill.functions import distributions, formatting
from pulsemill.functions.dates import Period, floor_time, utc_date
from pulsemill.functions.hashing import hash_bucket
from pulsemill.functions.labels import age_group, gender_label
from tests.building import view
from tests.comparing import to_records


def evaluate(spark, column, schema, values):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def test_period_construction_and_validation():
    assert Period.before(date(2025, 3, 1), 2) == Period(
        date(2025, 2, 27), date(2025, 2, 28)
    )
    assert Period.of_month(date(2024, 2, 10)).days == 29
    assert Period.of_month(date(2025, 12, 31)).last == date(2025, 12, 31)
    assert Period.around(date(2025, 8, 24), 3).days == 7
    with pytest.raises(ValueError, match="after its end"):
        Period(date(2025, 2, 1), date(2025, 1, 1))


def test_dates_and_time_slots_use_utc(make_logs):
    times = [
        "1969-12-31 23:59:59",
        "2025-08-01 00:00",
        "2025-08-01 23:59:59.999999",
        "2025-08-02",
    ]
    feed_df, _ = make_logs([view(1, time) for time in times])
    in_period = Period.of_day(date(2025, 8, 1)).has_time()
    rows = to_records(
        feed_df.select(utc_date(), floor_time(timedelta(hours=1)), in_period)
    )
    assert [tuple(row.values()) for row in rows] == [
        (date(1969, 12, 31), datetime(1969, 12, 31, 23), False),
        (date(2025, 8, 1), datetime(2025, 8, 1, 0), True),
        (date(2025, 8, 1), datetime(2025, 8, 1, 23), True),
        (date(2025, 8, 2), datetime(2025, 8, 2, 0), False),
    ]


def test_floor_time_interval_must_divide_day_evenly():
    with pytest.raises(ValueError, match="divide a day"):
        floor_time(timedelta(minutes=7))


def test_age_and_gender_labels(spark):
    ages = evaluate(spark, age_group(), "age int", [-1, 24, 25, 40, 41, 55, 56, None])
    assert ages == ["<25", "<25", "25-40", "25-40", "41-55", "41-55", "56+", "unknown"]
    genders = evaluate(spark, gender_label(), "gender int", [1, 0, 2, None])
    assert genders == ["female", "male", "unknown", "unknown"]


@pytest.mark.parametrize("buckets", [1, 4, 50, 2**31 - 1])
def test_hash_bucket_uses_full_md5_digest(spark, buckets):
    ids = [*range(200), -3, 2**62]
    digests = [hashlib.md5(f"{user_id}-salt".encode()).hexdigest() for user_id in ids]
    expected = [int(digest, 16) % buckets for digest in digests]
    assert (
        evaluate(spark, hash_bucket("id", "salt", buckets), "id bigint", ids)
        == expected
    )


def test_number_and_time_formatting(spark):
    value = col("value")
    numbers = [None, 7.4, 999.0, 12_345.0, -2_000.0, 1_234_567.0]
    compact = evaluate(spark, formatting.format_compact(value), "value double", numbers)
    assert compact == ["", "7", "999", "12K", "-2K", "1.2M"]
    assert evaluate(
        spark, formatting.format_percent(value), "value double", [0.1234]
    ) == ["12.3%"]
    assert evaluate(
        spark, formatting.format_percent_change(value), "value double", [0.012]
    ) == ["+1.2%"]
    times = evaluate(
        spark, formatting.format_time_of_day(value), "value bigint", [69_300, 86_400]
    )
    assert times == ["19:15", "00:00"]


def test_normal_distribution(spark):
    points, z = [-8.0, -1.0, 0.0, 1.96], col("z")
    cdf = evaluate(spark, distributions.normal_cdf(z), "z double", [*points, None])
    assert cdf[:-1] == pytest.approx(
        [math.erfc(-x / math.sqrt(2)) / 2 for x in points], rel=1e-12
    )
    assert cdf[-1] is None
    quantiles = evaluate(
        spark, distributions.normal_quantile(z), "z double", [0.025, 0.5]
    )
    assert quantiles == pytest.approx([NormalDist().inv_cdf(0.025), 0])


def test_t_p_values_match_closed_forms(spark):
    cases = {
        (3.0, 1.0): 1 - 2 * math.atan(3) / math.pi,
        (-1.5, 2.0): 1 - 1.5 / math.sqrt(2 + 1.5**2),
        (0.0, 5.0): 1.0,
        (1.959964, 1e9): 0.05,
        (None, 5.0): None,
        (1.0, None): None,
    }
    p_value_col = distributions.t_two_sided_p(col("t"), col("dof"))
    p_values = evaluate(spark, p_value_col, "t double, dof double", cases)
    assert p_values == pytest.approx(list(cases.values()))


@pytest.mark.parametrize("alpha", [0.001, 0.05, 0.5])
def test_p_value_at_t_critical_equals_alpha(spark, alpha):
    dof_rows = [(dof,) for dof in (1.0, 1.3, 2.0, 4.5, 30.0, 9_999.0, 10_000.0, 1e6)]
    dof_df = spark.createDataFrame(dof_rows, "dof double")
    critical_df = distributions.with_t_critical(dof_df, "t", "dof", alpha)
    rows = critical_df.select(
        "t", distributions.t_two_sided_p(col("t"), col("dof"))
    ).collect()
    assert [p_value for _, p_value in rows] == pytest.approx(
        [alpha] * len(rows), rel=1e-8
    )
    assert rows[0].t == pytest.approx(1 / math.tan(math.pi * alpha / 2), rel=1e-9)
