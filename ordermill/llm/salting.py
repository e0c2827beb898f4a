"""Salted joins for skewed join keys.

Adaptive query execution detects skew by compressed size, and duplicate rows compress to almost
nothing. When group sizes are already known, hot keys are therefore salted explicitly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 256
MAX_SALTS = 65_536

# Salt only this many of the largest groups to bound the broadcast size. Any other group holds
# less than 1 / SALTED_GROUPS of the rows and is joined unsalted.
SALTED_GROUPS = 10_000


def add_salt(
    df: DataFrame, groups: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    """Add a `salt` column that splits large `groups` (`key`, `members`) by hashing `salt_by`."""
    hot_keys = (
        groups.where(F.col("members") > ROWS_PER_SALT)
        .orderBy(F.desc("members"), key)
        .limit(SALTED_GROUPS)
        .select(key, _salt_count().alias("_salts"))
    )
    salt = F.coalesce(F.pmod(F.xxhash64(salt_by), "_salts"), F.lit(0)).cast("int")
    return (
        df.join(F.broadcast(hot_keys), key, "left")
        .withColumn("salt", salt)
        .drop("_salts")
    )


def explode_salts(num_salts: Column) -> Column:
    """Replicate each row once per salt value, from 0 to `num_salts` - 1."""
    return F.explode(F.sequence(F.lit(0), num_salts.cast("int") - 1))


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `groups` on `key`, salting the hot keys.

    `groups` must have one row per `key`, with the group size in `members`. It is read twice, so
    it should be materialized.
    """
    replicated = groups.withColumn("salt", explode_salts(_salt_count()))
    return (
        add_salt(df, groups, key, salt_by)
        .join(replicated, [key, "salt"], how)
        .drop("salt")
    )


def _salt_count() -> Column:
    return F.least(F.ceil(F.col("members") / ROWS_PER_SALT), F.lit(MAX_SALTS))
