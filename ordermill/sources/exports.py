"""Readers for source exports: a CSV file or folder per table and a JSON log of FX API responses."""

import csv
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordermill.session import map_concurrently
from ordermill.sources.raw import RawSource
from ordermill.sources.schemas import RAW_COLUMNS, raw_schema

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Validate each file's header against the schema, and fail on records with the wrong field count.
STRICT_CSV = {"enforceSchema": "false", "mode": "FAILFAST"}

# Tables with free-text fields that may contain line breaks.
MULTILINE_TABLES = ("raw_order_reviews",)


def read_csv(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str] = (),
    *,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files into string columns named by the header. Empty fields become null.

    Values are preserved, including line breaks. The read fails on a missing required column,
    a mismatched header, or a record with too few or too many fields.

    Multiline files are not splittable, so each is read by a single task. Export large tables as
    multiple files, or pass `multiline=False` if no value contains a line break.
    """
    header = spark.read.text(path, lineSep="\n").first()
    if header is None:
        raise ValueError(f"{path} has no header")
    columns = next(csv.reader([header.value.removeprefix(BYTE_ORDER_MARK)]))
    if missing_columns := [name for name in required_columns if name not in columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")

    # Set the line ending explicitly, as auto-detection would normalize CRLF inside values.
    line_ending = "\r\n" if header.value.endswith("\r") else "\n"
    df = (
        spark.read.schema(
            StructType([StructField(name, StringType()) for name in columns])
        )
        .options(**CSV_DIALECT, **STRICT_CSV, lineSep=line_ending, multiLine=multiline)
        .csv(path)
    )
    return df.select(
        *(F.nullif(f"`{name}`", F.lit("")).alias(name) for name in columns)
    )


def read_response_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the FX API response log from JSON Lines, with one API call per line."""
    return spark.read.schema(raw_schema("raw_fx_responses")).json(path, mode="FAILFAST")


def export_source(
    spark: SparkSession,
    export_dir: str,
    file_names: Mapping[str, str] | None = None,
    *,
    multiline: Collection[str] = MULTILINE_TABLES,
) -> RawSource:
    """Read `<folder>/<table>.csv` and `<folder>/raw_fx_responses.json`, files or folders.

    `file_names` maps a table to its export's name where that is another. Only the values of the
    `multiline` tables may hold line breaks; a file of any other is split over many tasks.
    """
    file_names = file_names or {}

    def read_table(table: str) -> DataFrame:
        if table == "raw_fx_responses":
            return read_response_log(
                spark, f"{export_dir}/{file_names.get(table, f'{table}.json')}"
            )
        path = f"{export_dir}/{file_names.get(table, f'{table}.csv')}"
        return read_csv(spark, path, RAW_COLUMNS[table], multiline=table in multiline)

    return read_table


def convert_exports(
    spark: SparkSession, source: RawSource, tables: Iterable[str], output_dir: str
) -> None:
    """Convert exports to `<output_dir>/<table>.parquet` to avoid reparsing on every daily load.

    Orders are sorted by purchase timestamp so that a daily load can skip other days' files.
    """

    def convert_table(table: str) -> None:
        df = source(table)
        if table == "raw_orders":
            df = df.orderBy("order_purchase_timestamp")
        df.write.parquet(f"{output_dir}/{table}.parquet")

    map_concurrently(spark, convert_table, tables)
