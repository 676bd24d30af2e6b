"""Human-readable labels for user attributes."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

UNKNOWN = "unknown"


def gender_label(female_code: int = 1, male_code: int = 0) -> Column:
    """Map `gender` codes to 'female' or 'male'; any other code maps to 'unknown'."""
    return expr(
        f"CASE gender WHEN {female_code:d} THEN 'female' WHEN {male_code:d} THEN 'male' ELSE '{UNKNOWN}' END"
    )


def age_group() -> Column:
    """Bucket `age` into age groups. Implausible ages are bucketed as is, without validation."""
    return expr(f"""CASE
            WHEN age < 25 THEN '<25'
            WHEN age <= 40 THEN '25-40'
            WHEN age <= 55 THEN '41-55'
            WHEN age > 55 THEN '56+'
            ELSE '{UNKNOWN}'
        END""")


def or_unknown(column: str) -> Column:
    """Replace nulls in a string column with 'unknown'."""
    return expr(f"coalesce({column}, '{UNKNOWN}') AS {column}")
