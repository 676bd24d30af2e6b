"""User segmentation. A dimension is a user attribute; a segment is one of its values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from pulsemill.functions.labels import age_group, gender_label, or_unknown
from pulsemill.operators.combine import columns_except

DIMENSIONS = ("gender", "age_group", "source", "os", "country", "city")
SEGMENT_KEYS = ("dimension", "segment")

# Allowed segments per filtered dimension, such as {"os": ["iOS"], "gender": ["female"]}.
Filters = Mapping[str, Sequence[str]]


def with_demographics(df: DataFrame) -> DataFrame:
    """Map the `gender` code to its label and bucket `age` into `age_group`."""
    labelled_df = df.withColumns({"gender": gender_label(), "age": age_group()})
    return labelled_df.withColumnRenamed("age", "age_group")


def filter_segments(labelled_df: DataFrame, filters: Filters | None) -> DataFrame:
    """Keep the rows that match an allowed segment in every filtered dimension."""
    for dimension, segments in (filters or {}).items():
        if dimension not in DIMENSIONS:
            raise ValueError(
                f"cannot filter on {dimension}; choose from {', '.join(DIMENSIONS)}"
            )
        allowed_segments = [segments] if isinstance(segments, str) else list(segments)
        labelled_df = labelled_df.filter(or_unknown(dimension).isin(allowed_segments))
    return labelled_df


def explode_segments(
    labelled_df: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    keep_null: bool = False,
) -> DataFrame:
    """Unpivot `dimensions` into (dimension, segment) rows so one aggregation covers them all."""
    stack_args = ", ".join(f"'{name}', {name}" for name in dimensions)
    other_cols = columns_except(labelled_df, *dimensions)
    long_df = labelled_df.selectExpr(
        *other_cols, f"stack({len(dimensions)}, {stack_args}) AS (dimension, segment)"
    )
    return (
        long_df if keep_null else long_df.withColumn("segment", or_unknown("segment"))
    )


def get_top_segments(
    sizes_df: DataFrame, size_col: str, k: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` segments per dimension by `size_col`, breaking ties by ascending name.

    Spark applies the limit within each task before the shuffle.
    """
    window = Window.partitionBy(*group_cols, "dimension").orderBy(
        desc(size_col), "segment"
    )
    ranked_df = sizes_df.withColumn("_rank", row_number().over(window))
    return ranked_df.filter(col("_rank") <= k).drop("_rank")
