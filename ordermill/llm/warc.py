"""Read and write zstandard-compressed web archives (`.warc.zst`).

Tasks stream archives through PyArrow file systems (local, HDFS, S3, GCS), holding one batch in
memory regardless of file size. Frames decompress independently, so files are splittable.
"""

import hashlib
import io
import time
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.frames import estimate_input_bytes
from ordermill.llm.salting import salted_join
from ordermill.llm.texts import to_utf8_bytes
from ordermill.llm.warc_format import (
    FrameReader,
    MalformedArchive,
    NestedArchive,
    base32,
    build_dictionary_frame,
    format_record,
    parse_record,
)
from ordermill.operators.joins import lookup_join
from ordermill.sources.files import Folder
from ordermill.sources.scratch import materialize

SUFFIX = ".warc.zst"
PAGE_ID_FIELD = "Page-ID"
SPLIT_BYTES = 64 * 1024**2
RECORD_SCHEMA = (
    "archive string, offset long, record_type string, record_id string, target_uri string, "
    "refers_to_id string, payload_digest string, headers map<string,string>, payload binary, "
    "error string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 * 1024**2
_DICTIONARY_BYTES = 64 * 1024


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    max_record_bytes: int = 1024**3,
    split_bytes: int | None = SPLIT_BYTES,
) -> DataFrame:
    """Read the archives at `path` into a DataFrame with `RECORD_SCHEMA`.

    `offset` is the byte offset of a record's frame, `headers` has lower-case keys, and
    `payload_digest` is the unprefixed base32 SHA-1 of the payload (the original's, for a revisit).
    Headers, lengths and declared digests are validated. Malformed data raises an error; without
    `strict` it becomes a row with only `archive`, `offset` and `error`, and reading resumes at the
    next record. An empty archive or folder returns no rows.

    Files are read in splits of `split_bytes`; the split size does not affect the rows. If a split
    boundary falls inside a payload that is itself a `.warc.zst` archive, the read fails rather
    than return the nested records as top-level ones. Pass None to read each file in one task.
    """
    if split_bytes is not None and split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(
        split_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split_batch in split_batches:
            for split in split_batch.to_pylist():
                for rows in _batched(
                    _read_split(**split, max_record_bytes=max_record_bytes)
                ):
                    if strict and (
                        bad_row := next((row for row in rows if "error" in row), None)
                    ):
                        raise MalformedArchive(
                            "{archive} at {offset}: {error}".format(**bad_row)
                        )
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return _plan_splits(spark, path, split_bytes).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with `columns` from the record referenced by `refers_to_id`.

    The struct is null if no `record_id` matches. `records` is scanned three times.
    """
    originals = (
        records.where("record_type <> 'revisit'")
        .groupBy(F.col("record_id").alias("refers_to_id"))
        .agg(F.min(F.struct(*columns)).alias("original"))
    )
    has_reference = F.isnotnull("refers_to_id")
    revisits = lookup_join(
        records.where(has_reference), originals, "refers_to_id", "left"
    )
    return records.where(~has_reference).unionByName(revisits, allowMissingColumns=True)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) and return a file manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes
    a response and the rest become revisits of it. `fetched_at` is a timestamp; nulls default to
    the current time. Each task writes one archive to a temporary file and renames it on
    completion, so retries do not create duplicates. `folder` must not already contain archives.

    Null html becomes an empty payload, and a null or empty URL becomes `about:blank`; invalid URI
    characters are percent-encoded. Null ids sort first. Rows that tie on the largest id are all
    responses. Other columns are ignored, and empty input writes no archives.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names(f"*{SUFFIX}"):
        raise FileExistsError(f"{folder} already holds archives")
    location = target.create()

    now = F.current_timestamp()
    captures = pages.select(
        "page_id",
        F.make_valid_utf8("url").alias("url"),
        F.unix_seconds(
            now if fetched_at is None else F.coalesce(fetched_at, now)
        ).alias("seconds"),
        to_utf8_bytes("html").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    duplicates = materialize(
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.count("*").alias("members"),
            F.max(F.struct("page_id", "url")).alias("original"),
        )
        .where("members > 1"),
        "payloads",
    )
    is_original = F.col("original.page_id").eqNullSafe(F.col("page_id"))
    annotated = salted_join(
        captures, duplicates, "digest", "page_id", "left"
    ).withColumn("original", F.when(~is_original, F.col("original")))
    manifest_schema = "archive string, records long, bytes long"
    manifest = annotated.mapInArrow(
        lambda batches: _write_archive(batches, location), manifest_schema
    )
    return materialize(manifest, "archives")


def _plan_splits(spark: SparkSession, path: str, split_bytes: int | None) -> DataFrame:
    """Split files into byte ranges (`archive`, `start`, `end`) and partition them evenly."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    size = F.lit(split_bytes).cast("long") if split_bytes else F.col("length")
    num_partitions = (
        estimate_input_bytes(files) // SPLIT_BYTES
        + spark.sparkContext.defaultParallelism
    )
    return (
        files.where("length > 0")
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.col("length") - 1, size)))
        .select(
            F.col("path").alias("archive"),
            "start",
            (F.col("start") + size).alias("end"),
        )
        .repartitionByRange(num_partitions, "archive", "start")
    )


def _read_split(
    archive: str, start: int, end: int, max_record_bytes: int
) -> Iterator[tuple[dict, int]]:
    """Yield each row of a split with its approximate size in bytes."""
    fs, path = _resolve_hadoop_path(archive)
    with io.BufferedReader(fs.open_input_file(path), _BATCH_BYTES) as stream:
        try:
            for offset, frame in FrameReader(stream, max_record_bytes).split(
                start, end
            ):
                location = {"archive": archive, "offset": offset}
                if isinstance(frame, MalformedArchive):
                    yield location | {"error": str(frame)}, len(archive)
                else:
                    yield location | _record_to_row(frame), len(archive) + len(frame)
        except NestedArchive as error:
            raise NestedArchive(f"{archive}: {error}") from None


def _record_to_row(record: bytes) -> dict:
    try:
        fields, payload = parse_record(record)
    except MalformedArchive as error:
        return {"error": str(error)}
    if fields["warc-type"] == "revisit":
        digest = fields.get("warc-payload-digest", "").partition("sha1:")[2] or None
    else:
        digest = base32(hashlib.sha1(payload).digest())
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "target_uri": fields.get("warc-target-uri"),
        "refers_to_id": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "headers": fields,
        "payload": payload,
    }


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    captures = (row.as_py() for batch in batches for row in batch.to_struct_array())
    warc_batches = _batched(
        (record, len(record)) for record in map(_serialize_capture, captures)
    )
    first_batch = next(warc_batches, None)
    if first_batch is None:
        return
    dictionary = _train_dictionary(first_batch)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)

    name = f"part-{TaskContext.get().partitionId():05d}{SUFFIX}"
    fs, path = _resolve_hadoop_path(folder)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        size = (
            stream.write(build_dictionary_frame(dictionary.as_bytes()))
            if dictionary
            else 0
        )
        for record in chain(first_batch, chain.from_iterable(warc_batches)):
            size += stream.write(compressor.compress(record))
            record_count += 1
    fs.move(temp_path, f"{path}/{name}")
    yield pa.record_batch(
        {"archive": [f"{folder}/{name}"], "records": [record_count], "bytes": [size]}
    )


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary on an archive's first records; return None if too few."""
    size = min(_DICTIONARY_BYTES, sum(map(len, records)) // 20)
    try:
        return zstandard.train_dictionary(size, records, k=256, d=8)
    except zstandard.ZstdError:
        return None


def _serialize_capture(capture: dict) -> bytes:
    payload = capture["payload"]
    digest = base32(capture["digest"])
    original = capture["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": time.strftime(
            "%Y-%m-%dT%H:%M:%SZ", time.gmtime(capture["seconds"])
        ),
        "WARC-Target-URI": _target_uri(capture),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if capture["page_id"] is not None:
        fields[PAGE_ID_FIELD] = quote(str(capture["page_id"]))
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, digest)
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original)
    http_header = f"{_HTTP_HEADER.format(len(payload))}\r\n\r\n".encode()
    return format_record(fields, http_header if original else http_header + payload)


def _record_id(page: dict, digest: str) -> str:
    name = f"{_target_uri(page)} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=_URI_PUNCTUATION)


def _batched[T](sized_items: Iterable[tuple[T, int]]) -> Iterator[list[T]]:
    batch, size = [], 0
    for item, item_size in sized_items:
        batch.append(item)
        size += item_size
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _resolve_hadoop_path(hadoop_path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path (an unescaped URI) to a PyArrow file system and path."""
    return FileSystem.from_uri(
        quote(hadoop_path.replace("s3a://", "s3://", 1), safe=":/@")
    )
