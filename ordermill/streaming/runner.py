"""Read incoming files as a stream and write each micro-batch exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordermill.sources.exports import CSV_DIALECT, MULTILINE_TABLES, STRICT_CSV
from ordermill.sources.schemas import raw_schema
from ordermill.sources.store import TableStore, Transaction

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {**CSV_DIALECT, **STRICT_CSV, "lineSep": "\n"},
}
FILE_FORMATS = tuple(_FORMAT_OPTIONS)


def read_inbox(
    spark: SparkSession,
    folder: str,
    table_name: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the files of a raw table as they appear in a folder or its subfolders.

    `options` are passed to Spark's reader. For CSV, set `lineSep` if records end in CRLF, and
    `multiLine` if values contain line breaks and the table is not in `MULTILINE_TABLES`.
    """
    reader = spark.readStream.schema(raw_schema(table_name)).format(file_format)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_format == "csv":
        reader = reader.option("multiLine", table_name in MULTILINE_TABLES)
    options = {
        "recursiveFileLookup": "true",
        **_FORMAT_OPTIONS[file_format],
        **(options or {}),
    }
    return reader.options(**options).load(folder)


def build_batch_writer(
    stream: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Return a writer that applies each micro-batch to the store in one transaction.

    The batch ID is committed with the data, so a batch that Spark replays after a restart is
    detected and skipped. The checkpoint is kept in the store because the two must stay in sync.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with store.transaction() as transaction:
            if batch_id > transaction.last_batch(name):
                process_batch(transaction, batch)
                transaction.record_batch(name, batch_id)
            else:
                # Stateful operators must still process a replayed batch to commit their state.
                batch.write.format("noop").mode("append").save()

    checkpoint_path = f"{store.root}/_streams/{name}"
    return stream.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(write_batch)


def run_available_now(*writers: DataStreamWriter) -> None:
    """Process everything that has arrived since the last run, then stop."""
    _run([writer.trigger(availableNow=True) for writer in writers])


def run_at_interval(interval: str, *writers: DataStreamWriter) -> None:
    """Process new files at an interval such as '5 minutes', until the streams are stopped."""
    _run([writer.trigger(processingTime=interval) for writer in writers])


def _run(writers: list[DataStreamWriter]) -> None:
    """Run streaming queries concurrently. If one fails, stop the others and raise its error."""
    active_queries: list[StreamingQuery] = []
    try:
        for writer in writers:
            active_queries.append(writer.start())
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
