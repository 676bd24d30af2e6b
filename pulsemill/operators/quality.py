"""Data-quality profiling for tables.

Column statistics are derived from one value-frequency table, in which even a heavily skewed value
takes up a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit, when
from pyspark.sql.types import DataType, NumericType, StringType

from pulsemill.functions.measures import named
from pulsemill.operators.combine import full_join_all, union_all, with_group_stats
from pulsemill.operators.ranking import QUARTILES, exact_quantiles, tally
from pulsemill.runtime import map_concurrently, materialize, run_concurrently

_COLUMN_KEYS = ["position"]

_COUNT_AGGS = {
    "filled_count": "sum(if(is_filled, frequency, 0))",
    "missing_count": "sum(if(is_filled, 0, frequency))",
    "distinct_count": "count_if(is_filled)",
    "duplicate_count": "sum(frequency - 1)",
}
_SIGN_COUNT_AGGS = {
    "zero_count": "sum(if(number = 0, frequency, 0))",
    "negative_count": "sum(if(number < 0, frequency, 0))",
}
_TOP_VALUE_AGGS = {
    "top_value": "min_by(text, struct(-frequency, text))",
    "top_count": "max(frequency)",
}


def count_values(df: DataFrame) -> DataFrame:
    """Count the non-null, null, distinct, duplicate, zero and negative values in each column.

    `duplicate_rows` is the table-level count of duplicate rows, repeated on every output row.
    """
    return _aggregate_counts(
        df, _count_value_frequencies(df), _count_duplicate_rows(df)
    ).drop("position")


def profile_table(df: DataFrame) -> DataFrame:
    """Extend `count_values` with moments and exact quartiles for numbers and the mode for strings."""
    spark = df.sparkSession
    frequencies, duplicate_row_count = map_concurrently(
        spark, materialize, [_count_value_frequencies(df), _count_duplicate_rows(df)]
    )
    numeric_frequencies = frequencies.filter("number IS NOT NULL")
    moments, quartiles = run_concurrently(
        spark,
        lambda: _compute_moments(numeric_frequencies),
        lambda: exact_quantiles(numeric_frequencies, "number", QUARTILES, _COLUMN_KEYS),
    )
    counts = _aggregate_counts(df, frequencies, duplicate_row_count)
    top_values = (
        frequencies.filter("text IS NOT NULL")
        .groupBy(*_COLUMN_KEYS)
        .agg(*named(_TOP_VALUE_AGGS))
    )
    stat_columns = [
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
        *_TOP_VALUE_AGGS,
    ]
    profile = full_join_all(counts, moments, quartiles, top_values, by=_COLUMN_KEYS)
    return profile.select(*counts.columns, *stat_columns).drop("position")


def _rename_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to c0, c1, ... to avoid quoting issues and name collisions."""
    return df.toDF(*(f"c{position}" for position in range(len(df.columns))))


def _count_duplicate_rows(df: DataFrame) -> DataFrame:
    distinct_rows = tally(
        _rename_by_position(df).selectExpr("struct(*) AS row"), ["row"]
    )
    return distinct_rows.selectExpr("coalesce(sum(frequency - 1), 0) AS duplicate_rows")


def _count_value_frequencies(df: DataFrame) -> DataFrame:
    """Count each column's value frequencies in its native type, using a single-column scan."""
    renamed_df = _rename_by_position(df)

    def count_column_values(position: int, data_type: DataType) -> DataFrame:
        column = f"c{position}"
        return tally(renamed_df, [column]).selectExpr(
            f"{position} AS position",
            f"{column} IS NOT NULL AS is_filled",
            f"double({column if isinstance(data_type, NumericType) else 'NULL'}) AS number",
            f"string({column if isinstance(data_type, StringType) else 'NULL'}) AS text",
            "frequency",
        )

    return union_all(
        count_column_values(i, field.dataType) for i, field in enumerate(df.schema)
    )


def _aggregate_counts(
    df: DataFrame, frequencies: DataFrame, duplicate_row_count: DataFrame
) -> DataFrame:
    # Placeholder rows leave the counts unchanged but give each column a row if the table is empty.
    positions = df.sparkSession.range(0, len(df.columns), numPartitions=1).toDF(
        "position"
    )
    counts = (
        union_all([frequencies, positions])
        .groupBy(*_COLUMN_KEYS)
        .agg(*named(_COUNT_AGGS | _SIGN_COUNT_AGGS))
    )
    return counts.fillna(0).select(
        "position",
        get(lit(df.columns), col("position").cast("int")).alias("column_name"),
        *_COUNT_AGGS,
        duplicate_row_count.scalar().alias("duplicate_rows"),
        *(when(_is_numeric(df), col(name)).alias(name) for name in _SIGN_COUNT_AGGS),
    )


def _is_numeric(df: DataFrame) -> Column:
    indexed_types = enumerate(field.dataType for field in df.schema)
    return col("position").isin(
        [i for i, data_type in indexed_types if isinstance(data_type, NumericType)]
    )


def _compute_moments(frequencies: DataFrame) -> DataFrame:
    # Use two passes for numerical stability, since IDs can be huge relative to their variance.
    mean_expr = "sum(number * frequency) / sum(frequency)"
    means = frequencies.groupBy(*_COLUMN_KEYS).agg(expr(f"{mean_expr} AS mean"))
    sum_squares_expr = "sum(frequency * pow(number - mean, 2))"
    agg_exprs = {
        "mean_value": mean_expr,
        "std_value": f"sqrt(try_divide({sum_squares_expr}, sum(frequency) - 1))",
        "min_value": "min(number)",
        "max_value": "max(number)",
    }
    return (
        with_group_stats(frequencies, means, _COLUMN_KEYS)
        .groupBy(*_COLUMN_KEYS)
        .agg(*named(agg_exprs))
    )
