"""Read and write WARC files as chunk tables, so that no record has to fit in memory.

A chunk table has one row per chunk of each record's payload:

    record_id, chunk_no, is_last   the record ID and the chunk's position in the record
    headers, http_headers          the record's WARC headers, and the HTTP headers preceding its payload, if any
    data                           the chunk's bytes

`write_archives` streams a chunk table to files. `read_archives` streams files into a chunk table, adding the
running payload length and SHA-1 digest, so the values on the last chunk cover the entire payload.
Tasks access files through pyarrow, which supports local, HDFS and object-store URIs.
"""

import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    format_string,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    map_filter,
    map_from_arrays,
    map_from_entries,
    md5,
    octet_length,
    posexplode_outer,
    regexp_replace,
    replace,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    transform,
    transform_keys,
    try_element_at,
    when,
)

from spillgate.functions.columns import pushdown_barrier
from spillgate.llm import batches, warc_format
from spillgate.llm.batches import SLICE_BYTES, Columns
from spillgate.llm.joins import bloom_join
from spillgate.llm.scratch import Workspace, store
from spillgate.operators.joins import salted_join
from spillgate.sinks.folders import Folder

CHUNK_BYTES = 64 * 2**10
PAGE_ID = "Page-ID"

# HTTP header template for stored pages, and the standard WARC profile for identical-payload revisits.
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CHUNK_SCHEMA = "record_id string, chunk_no int, is_last boolean, headers map<string, string>, http_headers binary, data binary"
_CHUNK_COLUMNS = ["record_id", "chunk_no", "is_last", "headers", "http_headers", "data"]


def pages_to_chunks(
    pages_df: DataFrame,
    fetched_at: datetime,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert rows of `page_id`, `url` and `html` to a chunk table: one record per row, with its chunks in order.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest ID becomes a
    response record, and the rest become revisit records that refer to it and have no payload. All other pages
    become response records.

    Null HTML is treated as an empty payload, and a null URL is written as about:blank. A page with a null ID is
    always a response. Record IDs are derived from the page ID and payload, so duplicate rows yield duplicate records.
    """
    payload = coalesce(col("html"), lit("")).cast("binary")
    # Archives store SHA-1 digests, but SHA-1 is vulnerable to collision attacks, so deduplicate on SHA-256.
    payload_with_hash = pushdown_barrier(payload=payload, content=sha2(payload, 256))
    hashed_df = pages_df.select(col("page_id").cast("long"), "url", payload_with_hash)
    revisits_df = _find_revisits(
        hashed_df.filter(octet_length("payload") >= min_revisit_bytes)
    )
    joined_df = bloom_join(hashed_df, revisits_df, "page_id").withColumn(
        "original", try_element_at("originals", col("content"))
    )

    payload_bytes = when(isnull("original"), octet_length("payload")).otherwise(0)
    http_headers = format_string(_HTTP_HEAD, octet_length("payload")).cast("binary")
    last_chunk_no = floor(greatest(payload_bytes - 1, lit(0)) / chunk_bytes).cast("int")
    payload_chunks = transform(
        sequence(lit(0), last_chunk_no),
        lambda chunk_no: substring(
            "payload",
            chunk_no * chunk_bytes + 1,
            least(payload_bytes, lit(chunk_bytes)),
        ),
    )
    records_df = joined_df.select(
        _record_id(col("page_id")).alias("record_id"),
        last_chunk_no.alias("last"),
        _page_headers(fetched_at, octet_length(http_headers) + payload_bytes).alias(
            "headers"
        ),
        http_headers.alias("http_headers"),
        payload_chunks.alias("pieces"),
    )
    chunks_df = records_df.select(
        "*", posexplode_outer("pieces").alias("chunk_no", "data")
    )
    return chunks_df.withColumn("is_last", col("chunk_no") == col("last")).select(
        *_CHUNK_COLUMNS
    )


def write_archives(
    chunks_df: DataFrame,
    path: str,
    in_order: bool = False,
    file_bytes: int = 2**30,
    level: int = 3,
) -> DataFrame:
    """Write a chunk table to a new folder as .warc.gz files, and return each file's `path` and `records` count.

    Set `in_order` to skip the shuffle when each record's chunks are already contiguous and ordered, as in the
    output of `pages_to_chunks` and `read_archives`. Otherwise, chunks are repartitioned by record, deduplicated
    and sorted. A missing chunk raises an error.

    Each file is written to a temporary path and renamed once complete. A retried task writes the same file names.
    """
    folder = Folder(chunks_df.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    output_df = chunks_df.select(*_CHUNK_COLUMNS)
    if not in_order:
        key_cols = ["record_id", "chunk_no"]
        output_df = (
            output_df.repartition("record_id")
            .dropDuplicates(key_cols)
            .sortWithinPartitions(*key_cols)
        )
    write_partition = partial(_write_files, folder.uri(), file_bytes, level)
    return store(
        batches.map_batches(output_df, write_partition, "path string, records long")
    )


def read_archives(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the .warc and .warc.gz files in a folder as a chunk table with `payload_bytes` and `payload_digest`.

    Each file is streamed by a single task. A corrupt file fails the job with an error that names the file.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
        .select("path")
    )
    schema = f"{_CHUNK_SCHEMA}, payload_bytes long, payload_digest string"
    return batches.map_batches(files_df, partial(_read_files, chunk_bytes), schema)


def index_pages(chunks_df: DataFrame) -> DataFrame:
    """Build an index with one row per response or revisit record in a chunk table read from archives.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url`. A revisit gets
    the length and digest computed from the response it refers to, and that page's ID as `refers_to`. All three
    are null if the response is not in the table.
    """
    normalized_headers = transform_keys("headers", lambda name, _: lower(name))
    records_df = store(
        chunks_df.filter("is_last")
        .withColumn("headers", normalized_headers)
        .select(
            "record_id",
            "payload_bytes",
            "payload_digest",
            col("headers")[PAGE_ID.lower()].try_cast("long").alias("page_id"),
            col("headers")["warc-type"].alias("record_type"),
            col("headers")["warc-target-uri"].alias("url"),
            col("headers")["warc-refers-to"].alias("response_id"),
        )
    )
    responses_df, revisits_df = (
        records_df.filter(col("record_type") == kind)
        for kind in ("response", "revisit")
    )
    payloads_df = responses_df.select(
        col("record_id").alias("response_id"),
        "payload_bytes",
        "payload_digest",
        col("page_id").alias("refers_to"),
    )
    revisits_df = revisits_df.drop("payload_bytes", "payload_digest")
    resolved_df = salted_join(
        revisits_df, payloads_df.distinct(), ["response_id"], ["record_id"], "left"
    )
    index_df = responses_df.unionByName(resolved_df, allowMissingColumns=True)
    return index_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _find_revisits(rows: DataFrame) -> DataFrame:
    """Return each revisit's `page_id` with `originals`, a map from payload hash to the response's page ID."""
    with Workspace() as workspace:
        hashes_df = workspace.store(rows.select("page_id", "content").dropna())
        canonical_df = hashes_df.groupBy("content").agg(
            F.max("page_id").alias("original"), count("*").alias("pages")
        )
        duplicates_df = salted_join(
            hashes_df, canonical_df.filter("pages > 1"), ["content"], ["page_id"]
        ).filter("page_id < original")
        originals = map_from_entries(collect_set(struct("content", "original")))
        return store(duplicates_df.groupBy("page_id").agg(originals.alias("originals")))


def _record_id(page_id: Column) -> Column:
    """Build a deterministic, name-based UUID so that a revisit can reference its response without a join."""
    hex_digest = md5(concat_ws(":", page_id, "content"))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _page_headers(fetched_at: datetime, block_bytes: Column) -> Column:
    is_revisit = isnotnull("original")
    sanitized_url = replace(
        regexp_replace("url", r"[\p{Cc}\u2028\u2029]", ""), lit(" "), lit("%20")
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id")),
        "WARC-Date": lit(f"{fetched_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce(sanitized_url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD),
        "WARC-Refers-To": when(is_revisit, _record_id(col("original"))),
        PAGE_ID: col("page_id").cast("string"),
        "Content-Type": lit(warc_format.HTTP_RESPONSE),
        "Content-Length": block_bytes.cast("string"),
    }
    headers = map_from_arrays(lit(list(fields)), array(*fields.values()))
    return map_filter(headers, lambda _, value: isnotnull(value))


def _write_files(
    uri: str, file_bytes: int, level: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    filesystem, output_dir = FileSystem.from_uri(uri)
    chunks = (
        chunk
        for batch in batches.slice_batches(rows, "data")
        for chunk in batch.to_pylist()
    )
    file_index, first_chunk = 0, next(chunks, None)
    while first_chunk:
        file_name = (
            f"part-{TaskContext.get().partitionId():05d}-{file_index:04d}.warc.gz"
        )
        temp_path = f"{output_dir}/.{uuid.uuid4().hex}.open"
        record_count = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=SLICE_BYTES
        ) as stream:
            while first_chunk and stream.tell() < file_bytes:
                warc_format.write_record(stream, first_chunk, chunks, level)
                record_count, first_chunk = record_count + 1, next(chunks, None)
        filesystem.move(temp_path, f"{output_dir}/{file_name}")
        yield [f"{unquote(uri)}/{file_name}"], [record_count]
        file_index += 1


def _read_files(chunk_bytes: int, rows: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer, buffered_bytes = [], 0
    for file_uri in (path for batch in rows for path in batch["path"].to_pylist()):
        for chunk in _read_file(file_uri, chunk_bytes):
            buffer.append(chunk)
            buffered_bytes += (
                len(chunk.data)
                + len(chunk.http_headers)
                + sum(map(len, chunk.headers.values()))
            )
            if buffered_bytes >= SLICE_BYTES:
                yield list(map(list, zip(*buffer)))
                buffer, buffered_bytes = [], 0
    yield list(map(list, zip(*buffer)))


def _read_file(file_uri: str, chunk_bytes: int) -> Iterator[warc_format.Chunk]:
    filesystem, path = FileSystem.from_uri(quote(file_uri, safe=":/@"))
    with filesystem.open_input_stream(path, compression=None) as raw:
        stream = io.BufferedReader(
            pa.CompressedInputStream(raw, "gzip") if path.endswith(".gz") else raw,
            CHUNK_BYTES,
        )
        try:
            yield from warc_format.read_chunks(stream, chunk_bytes)
        except (OSError, ValueError) as error:
            raise ValueError(f"cannot read {file_uri}: {error}") from error
