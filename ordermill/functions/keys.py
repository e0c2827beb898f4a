"""Surrogate keys and row fingerprints."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator and null placeholder for surrogate keys. Do not change these: downstream systems
# already hold keys generated with them.
KEY_SEPARATOR = "-"
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the lowercase hex MD5 hash of the concatenated columns. The result is never null."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_KEY_PART)) for name in columns
    ]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def fingerprint(*columns: Column) -> list[Column]:
    """Return two differently seeded 64-bit hashes that together identify non-null values."""
    return [
        F.xxhash64(F.lit(seed), *columns).alias(f"fingerprint_{seed}")
        for seed in (1, 2)
    ]
