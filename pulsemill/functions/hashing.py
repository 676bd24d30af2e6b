"""Salted hash bucketing of ids."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, conv, lit, md5, substring


def hash_bucket(id_column: str, salt: str, num_buckets: int) -> Column:
    """Return the MD5 digest of '<id>-<salt>', as an unsigned 128-bit integer, modulo `num_buckets`.

    Any service that can compute MD5 can reproduce the bucket assignment. The digest overflows
    Spark's numeric types, so the modulo is computed from its two 64-bit halves as decimals.
    """
    if not 0 < num_buckets < 2**31:
        raise ValueError(
            f"the number of buckets must be a positive 32-bit integer, not {num_buckets}"
        )
    digest = md5(concat(col(id_column).cast("string"), lit(f"-{salt}")))
    high, low = (
        conv(substring(digest, start, 16), 16, 10).cast("decimal(20, 0)")
        for start in (1, 17)
    )
    return ((high * (2**64 % num_buckets) + low) % num_buckets).cast("int")
