"""Tests for Zstandard-compressed WARC archives. All pages and corrupt archives are synthetic."""

import io
import random
import struct

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from ordermill.frames import create_local_dataframe
from ordermill.llm import queries
from ordermill.llm.warc import read_archives, write_archives
from ordermill.llm.warc_format import (
    FrameReader,
    MalformedArchive,
    format_record,
    parse_record,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    random_text,
    with_clashing_columns,
)
from tests.support.comparison import assert_rows

RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\n"
    b"WARC-Date: 2024-01-02T03:04:05Z\r\nwarc-target-uri: http://example.com/\r\n"
    b"Note: folded\r\n\tline\r\nWARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def make_pages(spark, rows):
    return create_local_dataframe(spark, rows, "page_id long, url string, html string")


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def test_payloads_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    rng = random.Random(1)
    output_dir = str(tmp_path / "crawl 100%")
    bodies = [*EDGE_CASE_TEXTS[1:], RECORD.decode(), random_text(rng, 900_000), "abc"]
    rows = [(i, f"http://example.com/{i}", html) for i, html in enumerate(bodies)]
    rows += [
        (50, "http://x/é \r\nA: b", "abcd"),
        (51, None, "abcd"),
        (None, "", "abcd"),
    ]
    rows += [(52, "u", "abc"), (53, "u", None)]
    pages_df = with_clashing_columns(make_pages(spark, rows))
    fetched_at = F.timestamp_seconds("page_id")
    manifest_df = write_archives(
        pages_df, output_dir, fetched_at=fetched_at, min_revisit_bytes=4
    )
    assert sum(archive.records for archive in manifest_df.collect()) == len(rows)

    records = {
        row.headers.get("page-id"): row
        for row in read_archives(spark, output_dir).collect()
    }
    for page_id, _, html in rows:
        record = records[None if page_id is None else str(page_id)]
        if page_id in (50, None):
            assert (record.record_type, record.refers_to_id) == (
                "revisit",
                records["51"].record_id,
            )
            assert (record.payload, record.payload_digest) == (
                b"",
                records["51"].payload_digest,
            )
        else:
            assert (record.record_type, record.payload) == (
                "response",
                (html or "").encode(),
            )
    assert records["50"].target_uri == "http://x/%C3%A9%20%0D%0AA:%20b"
    assert records["51"].target_uri == "about:blank"
    assert records["51"].headers["warc-date"] == "1970-01-01T00:00:51Z"
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


def test_record_decompresses_independently_from_offset_and_dictionary(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (i, "http://example.com/", f"<p>{random_text(rng, 50)}</p>") for i in range(300)
    ]
    write_archives(make_pages(spark, rows).coalesce(1), str(tmp_path))
    (archive,) = (file.read_bytes() for file in tmp_path.iterdir())
    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    assert magic == 0x184D2A5D

    record = read_archives(spark, str(tmp_path)).collect()[200]
    frame = archive[record.offset :]
    assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id()
    decoded = zstandard.ZstdDecompressor(dictionary).decompressobj().decompress(frame)
    assert decoded.startswith(b"WARC/1.1\r\n") and decoded.endswith(
        record.payload + b"\r\n\r\n"
    )


def test_split_read_matches_unsplit_read(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, "u", random_text(rng, 9_000 if i == 70 else 50)) for i in range(300)]
    write_archives(make_pages(spark, rows).coalesce(1), str(tmp_path))
    unsplit_df, split_df = (
        read_archives(spark, str(tmp_path), split_bytes=size) for size in (None, 999)
    )
    assert split_df.select(F.spark_partition_id()).distinct().count() > 1
    assert split_df.orderBy("offset").collect() == unsplit_df.collect()
    assert unsplit_df.count() == len(rows)


def test_frames_and_errors_are_emitted_exactly_once_for_any_split_size():
    dictionary = zstandard.ZstdCompressionDict(RECORD)
    frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress(RECORD)
    segments = [
        make_skippable_frame(0x184D2A5D, RECORD),
        b"",
        make_skippable_frame(0x184D2A50, frame[:4] + b"only looks like a frame"),
        zstandard.compress(b"stray"),
        b"not a frame",
        frame[:-4] + b"1234",
        frame[:-3],
    ]
    archive = frame.join(segments)

    def read_frames(split_size):
        readers = (
            (FrameReader(io.BytesIO(archive), 999), start)
            for start in range(0, len(archive), split_size)
        )
        return [
            (offset, repr(result))
            for reader, start in readers
            for offset, result in reader.split(start, start + split_size)
        ]

    expected = read_frames(len(archive))
    assert (
        len(expected),
        [content for _, content in expected].count(repr(RECORD)),
    ) == (10, 6)
    for split_size in range(1, len(archive)):
        assert read_frames(split_size) == expected


def test_nested_archive_records_are_not_read_as_top_level_records(spark, tmp_path):
    padding = random.Random(4).randbytes(20_000)
    payload = padding[:10_000] + zstandard.compress(RECORD) + padding[10_000:]
    headers = {
        "WARC-Type": "metadata",
        "WARC-Record-ID": "<urn:x:2>",
        "WARC-Date": "2024",
    }
    (tmp_path / "outer.warc.zst").write_bytes(
        zstandard.compress(format_record(headers, payload))
    )
    unsplit_df = read_archives(spark, str(tmp_path), split_bytes=None)
    assert_rows(unsplit_df.select("payload"), [(payload,)])
    with pytest.raises(PythonException, match="outer.warc.zst: .* unsplit"):
        read_archives(spark, str(tmp_path), strict=False, split_bytes=5_000).collect()


def test_reads_archives_with_optional_raw_dictionary_and_extension_frames(
    spark, tmp_path
):
    dict_compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(RECORD)
    )
    stream_buffer = io.BytesIO()
    zstandard.ZstdCompressor().copy_stream(io.BytesIO(RECORD), stream_buffer)
    archives = {
        "plain": make_skippable_frame(0x184D2A5D, RECORD)
        + dict_compressor.compress(RECORD),
        "none": stream_buffer.getvalue()
        + make_skippable_frame(0x184D2A50, b"index")
        + zstandard.compress(RECORD),
        "empty": b"",
    }
    for name, content in archives.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(content)
    records_df = read_archives(spark, str(tmp_path)).select(
        "target_uri", "headers.note", "payload"
    )
    assert_rows(records_df, [("http://example.com/", "folded line", b"hello")] * 3)


@pytest.mark.parametrize(
    ("sound", "damaged", "complaint"),
    [
        (b"WARC/1.0", b"HTTP/1.0", "no WARC header"),
        (b"Note:", b"Note", "no field"),
        (b"Note:", b"WARC-Type:", "warc-type is repeated"),
        (b"WARC-Record-ID", b"ID", "warc-record-id is missing"),
        (b"warc-target-uri", b"uri", "warc-target-uri is missing"),
        (b":05Z", b":05+01", "no UTC time"),
        (b"Length: 5", b"Length: 6", "content-length is 6, not 5"),
        (b"hello\r\n\r\n", b"hello\r\n", "blank line"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "content-length is 5"),
        (b"hello", b"jello", "warc-block-digest does not match"),
    ],
)
def test_rejects_malformed_record(sound, damaged, complaint):
    with pytest.raises(MalformedArchive, match=complaint):
        parse_record(RECORD.replace(sound, damaged))


def test_strict_read_raises_and_permissive_read_returns_error_rows(spark, tmp_path):
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    suffix_by_error = {
        "no WARC header": zstandard.compress(b"stray") + frame,
        "cut off": frame[:-9],
        "no zstandard frame": b"not a frame" + frame,
        "checksum": frame[:-4] + b"1234",
        "after the first frame": make_skippable_frame(0x184D2A5D, b"late"),
        "too large": zstandard.compress(bytes(10**7)),
    }
    for error_message, suffix in suffix_by_error.items():
        (tmp_path / f"{error_message}.warc.zst").write_bytes(frame + suffix)
    rows = read_archives(
        spark, str(tmp_path), strict=False, max_record_bytes=10**6
    ).collect()
    error_rows = [row for row in rows if row.error]
    assert (len(error_rows), len(rows)) == (6, 14)
    for error_row in error_rows:
        assert (
            error_row.archive.rpartition("/")[2].removesuffix(".warc.zst")
            in error_row.error
        )
        assert error_row.offset == len(frame)
    with pytest.raises(PythonException, match=f"warc.zst at {len(frame)}"):
        read_archives(spark, str(tmp_path)).collect()


def test_query_matches_reference_sql(spark, medium_dir, tmp_path):
    edge_case_rows = [(i, None, html) for i, html in enumerate(EDGE_CASE_TEXTS * 2)]
    edge_case_rows += [
        (99, "u", "tie"),
        (99, "v", "tie"),
        (None, "u", "tie"),
        (None, "u", "alone"),
    ]
    edge_case_rows += [(i, "u", "a third of all pages") for i in range(100, 900)]
    for name, rows in {"odd": edge_case_rows, "empty": []}.items():
        make_pages(spark, rows).write.parquet(f"{tmp_path}/{name}/pages.parquet")
    for data_dir in (medium_dir, f"{tmp_path}/odd", f"{tmp_path}/empty"):
        result_df = queries.archived_pages(spark, data_dir)
        assert_matches_statement(result_df, "archived_pages", data_dir, "pages")
