"""Text column helpers for word counts, whitespace handling and Arrow UDFs."""

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# ASCII whitespace (the same set as `bytes.split`) and a regex for whitespace-delimited words.
WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"

# Processing a text batch takes several times its size in memory, and Spark's default is 64 MB.
BATCH_BYTES = 2 * 1024**2
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast `text` to UTF-8 bytes, treating null as empty."""
    return or_empty(text).cast("binary")


def without_white_space(text: Column | str) -> Column:
    """Remove all ASCII whitespace, treating null as empty."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, or_empty(text)
    )


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words, returning 0 for null."""
    return F.regexp_count(or_empty(text), F.lit(WORD)).cast("long")


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES` unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter that calls `factory` once per Python worker and caches the result."""
    # Each worker reuses its own copy of a broadcast variable across the tasks that need it.
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def map_texts(
    text: Column | str,
    func_factory: Callable[[], Callable[[bytes], object]],
    result_type: str,
) -> Column:
    """Apply a function to the UTF-8 bytes of each full text, treating null as empty.

    `func_factory` builds the function once per Python worker. Texts arrive in Arrow batches and
    are converted to Python objects one at a time, so a task holds only one batch plus the working
    memory for one text.
    """
    spark = SparkSession.active()
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)
    use_small_batches(spark)
    get_func = cache_per_worker(spark, func_factory)

    @F.arrow_udf(spark_type)
    def measure_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = get_func()
        for batch in batches:
            yield pa.array([func(value.as_py()) for value in batch], arrow_type)

    return measure_texts(to_utf8_bytes(text))
