"""Validation checks that run before a table is written."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType


class ValidationError(ValueError):
    """Raised when a table fails pre-write validation."""


def find_schema_errors(actual: StructType, expected: StructType) -> list[str]:
    """Return an error message for each expected column that is missing or has the wrong type.

    All timestamps are UTC, so `TimestampNTZType` is treated as `TimestampType`.
    """
    actual_types = {
        field.name: (
            TimestampType() if field.dataType == TimestampNTZType() else field.dataType
        )
        for field in actual
    }
    errors = []
    for field in expected:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            found = actual_types[field.name].simpleString()
            required = field.dataType.simpleString()
            errors.append(f"column {field.name} is {found}, not {required}")
    return errors


def require_schema(name: str, actual: StructType, expected: StructType) -> None:
    """Raise `ValidationError` if any expected column is missing or has the wrong type."""
    if errors := find_schema_errors(actual, expected):
        raise ValidationError(f"{name}: {'; '.join(errors)}")


def conform_to_schema(name: str, df: DataFrame, schema: StructType) -> DataFrame:
    """Validate `df` and select the columns of `schema` by name, in order and without casting."""
    require_schema(name, df.schema, schema)
    return df.selectExpr(*schema.names)


def validate_table(df: DataFrame, schema: StructType) -> list[str]:
    """Return the errors that block loading an extract: schema mismatches and empty input."""
    errors = find_schema_errors(df.schema, schema)
    return [*errors, "it has no rows"] if df.isEmpty() else errors
