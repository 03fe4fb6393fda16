import gzip
import hashlib
import io
import tracemalloc
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException

from spillgate.llm import warc
from spillgate.llm.warc_format import read_chunks
from tests.support import collect_tuples

FETCHED_AT = datetime(2025, 3, 3, tzinfo=timezone.utc)
LARGE_PAYLOAD = "é😀 " * 3000
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"


def make_chunks_df(spark, rows, **options):
    pages_df = spark.createDataFrame(
        [(*row, 0) for row in rows],
        "page_id long, url string, html string, payload int",
    )
    return warc.pages_to_chunks(pages_df, FETCHED_AT, **options)


def sha1(data):
    return hashlib.sha1(data).hexdigest()


def test_round_trip_with_revisits(spark, tmp_path):
    html_by_id = {
        1: LARGE_PAYLOAD,
        9: LARGE_PAYLOAD,
        5: LARGE_PAYLOAD,
        2: "a" * 999,
        3: "a" * 999,
        6: "é" * 500,
        7: "é" * 500,
        4: None,
        8: WARC_LIKE_PAYLOAD,
    }
    rows = [
        (page_id, f"http://site.example/{page_id} x\r\nInjected: 1", html)
        for page_id, html in html_by_id.items()
    ]
    rows += [(None, None, LARGE_PAYLOAD), rows[0], rows[1]]
    archive_dir = tmp_path / "with space"
    files_df = warc.write_archives(
        make_chunks_df(spark, rows, chunk_bytes=1000),
        str(archive_dir),
        in_order=True,
        file_bytes=500,
    )
    assert sum(row.records for row in files_df.collect()) == len(rows)

    refers_to = {1: 9, 5: 9, 6: 7}
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    expected = [
        (
            page_id,
            len(data),
            sha1(data),
            "revisit" if page_id in refers_to else "response",
            refers_to.get(page_id),
        )
        for page_id, data in payloads
    ]
    index_df = warc.index_pages(
        warc.read_archives(spark, str(archive_dir), chunk_bytes=777)
    ).drop("url")
    assert sorted(collect_tuples(index_df), key=repr) == sorted(expected, key=repr)

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.iterdir()
    )
    assert (
        decompressed.count(LARGE_PAYLOAD.encode()) == 3
        and b"\nInjected" not in decompressed
    )
    assert (
        decompressed.startswith(b"WARC/1.1\r\nWARC-Type: ")
        and b"WARC-Date: 2025-03-03T00:00:00Z\r\n" in decompressed
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(index_df, str(archive_dir))


def test_shuffled_chunks_are_sorted_on_write_and_read_with_cumulative_digests(
    spark, tmp_path
):
    chunks_df = make_chunks_df(
        spark, [(1, "http://site.example/", LARGE_PAYLOAD)] * 2, chunk_bytes=999
    ).repartition(5)
    warc.write_archives(chunks_df, str(tmp_path / "whole"))
    reloaded_df = warc.read_archives(spark, str(tmp_path / "whole"), chunk_bytes=7000)
    data = LARGE_PAYLOAD.encode()
    assert collect_tuples(
        reloaded_df, "chunk_no", "is_last", "data", "payload_bytes", "payload_digest"
    ) == [
        (chunk_no, end == len(data), data[end - 7000 : end], end, sha1(data[:end]))
        for chunk_no, end in enumerate((7000, 14_000, 21_000))
    ]
    with pytest.raises(PythonException, match="chunk 3 of record .* is missing"):
        warc.write_archives(chunks_df.filter("chunk_no != 3"), str(tmp_path / "broken"))


def test_reads_large_record_in_constant_memory():
    size = 64 * 2**20
    compressed = gzip.compress(
        b"WARC/1.0\r\ncontent-length: %d\r\n\r\n" % size + bytes(size) + b"\r\n\r\n", 1
    )
    tracemalloc.start()
    bytes_read = sum(
        len(chunk.data)
        for chunk in read_chunks(gzip.open(io.BytesIO(compressed)), 2**16)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == size and peak < 2 * 2**20


def test_reads_folded_headers_and_non_http_records():
    [chunk] = read_chunks(
        io.BytesIO(
            b"WARC/1.0\r\nNote: a\r\n\tb\r\nNote: c\r\nContent-Length: 4\r\n\r\nx\n\ny\r\n\r\n"
        ),
        10,
    )
    assert (chunk.headers["Note"], chunk.http_headers, chunk.data) == (
        "a b, c",
        b"",
        b"x\n\ny",
    )


# These archives are deliberately malformed.
@pytest.mark.parametrize(
    "archive",
    [b"junk\r\n", b"WARC/1.1\r\n\r\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc"],
)
def test_malformed_archive_raises_value_error(archive):
    with pytest.raises(ValueError, match="record"):
        list(read_chunks(io.BytesIO(archive), 10))
