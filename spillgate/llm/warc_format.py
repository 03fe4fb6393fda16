"""Stream WARC 1.1 (ISO 28500) records to and from a single file, one payload chunk at a time."""

import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

VERSION_LINE = "WARC/1.1"
HTTP_RESPONSE = "application/http; msgtype=response"
MAX_HEADER_BYTES = 16 * 2**20

_GZIP = 16 + zlib.MAX_WBITS


class Chunk(NamedTuple):
    """A chunk of a record's payload. `payload_bytes` and `payload_digest` are cumulative through this chunk."""

    record_id: str
    chunk_no: int
    is_last: bool
    headers: dict[str, str]
    http_headers: bytes
    data: bytes
    payload_bytes: int
    payload_digest: str


def write_record(
    out: BinaryIO, first_chunk: dict, chunks: Iterator[dict], compression_level: int
) -> None:
    """Write one record as a separate gzip member, consuming its remaining chunks from `chunks`."""
    headers = (
        (name, " ".join(value.splitlines()))
        for name, value in first_chunk["headers"]
        if value is not None
    )
    header_block = "".join(f"{name}: {value}\r\n" for name, value in headers)
    compressor = zlib.compressobj(compression_level, wbits=_GZIP)
    out.write(
        compressor.compress(
            f"{VERSION_LINE}\r\n{header_block}\r\n".encode()
            + first_chunk["http_headers"]
        )
    )

    chunk = first_chunk
    chunk_no = 0
    bytes_written = len(first_chunk["http_headers"])
    while True:
        if not chunk or (chunk["record_id"], chunk["chunk_no"]) != (
            first_chunk["record_id"],
            chunk_no,
        ):
            raise ValueError(
                f"chunk {chunk_no} of record {first_chunk['record_id']} is missing"
            )
        out.write(compressor.compress(chunk["data"]))
        bytes_written += len(chunk["data"])
        if chunk["is_last"]:
            break
        chunk, chunk_no = next(chunks, None), chunk_no + 1
    if str(bytes_written) != _field(dict(first_chunk["headers"]), "Content-Length"):
        raise ValueError(
            f"record {first_chunk['record_id']} has {bytes_written} bytes, which is not its Content-Length"
        )
    out.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield one or more chunks per record of an uncompressed archive. Raise `ValueError` if it is corrupt."""
    while line := stream.readline(MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected the start of a record, not {line[:40]!r}")
        headers = _parse_fields(_read_head(stream, MAX_HEADER_BYTES))
        record_id = _field(headers, "WARC-Record-ID")
        content_length = _field(headers, "Content-Length")
        if not content_length.isdecimal():
            raise ValueError(f"record {record_id} has no valid Content-Length")
        is_http = _field(headers, "Content-Type").lower().startswith("application/http")
        http_headers = (
            _read_head(stream, min(int(content_length), MAX_HEADER_BYTES))
            if is_http
            else b""
        )

        payload_size = int(content_length) - len(http_headers)
        digest = hashlib.sha1(usedforsecurity=False)
        for chunk_no, start in enumerate(range(0, max(payload_size, 1), chunk_bytes)):
            end = min(start + chunk_bytes, payload_size)
            if len(data := stream.read(end - start)) < end - start:
                raise ValueError(f"record {record_id} is cut off")
            digest.update(data)
            yield Chunk(
                record_id,
                chunk_no,
                end == payload_size,
                headers,
                http_headers,
                data,
                end,
                digest.hexdigest(),
            )


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read header lines up to and including the first blank line."""
    header_block = bytearray()
    while line := stream.readline(max_bytes - len(header_block)):
        header_block += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header_block)


def _parse_fields(header_block: bytes) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and joining the values of repeated fields with commas."""
    fields: dict[str, str] = {}
    name = None
    for line in filter(
        None, (raw.decode(errors="replace") for raw in header_block.splitlines())
    ):
        if line[0] in " \t" and name is not None:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = map(str.strip, line.partition(":"))
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _field(headers: dict[str, str], name: str) -> str:
    return headers.get(name) or next(
        (value for key, value in headers.items() if key.lower() == name.lower()), ""
    )
