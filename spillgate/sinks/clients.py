"""Client sinks that acknowledge each send, so they can reject some records and accept the rest.

Spark's built-in sinks fail the whole task on any error. Here tasks call the destination directly, and
rejected records become production failures that the failure policy handles.
"""

import errno
import hashlib
import json
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, isnull, when
from pyspark.sql.types import StringType, StructField, StructType

from spillgate.functions import codec
from spillgate.operators import steps
from spillgate.operators.positions import POSITION_COLUMNS, deduplicate_and_repartition
from spillgate.sinks.topics import Step


class Message(NamedTuple):
    """An outgoing record. Receivers can deduplicate redeliveries by source partition and offset."""

    key: bytes | None
    value: bytes
    src_partition: int
    src_offset: int


# `send(address, messages)` is atomic: it delivers all messages, or raises `OSError` and delivers none.
SendFn = Callable[[str | None, list[Message]], None]
ConnectFn = Callable[[], AbstractContextManager[SendFn]]

ERROR_TYPE_BY_ERRNO = {
    errno.EACCES: "access_denied",
    errno.EPERM: "access_denied",
    errno.ETIMEDOUT: "sink_timeout",
    errno.EDQUOT: "quota_exceeded",
    errno.ENOSPC: "quota_exceeded",
}


@dataclass(frozen=True)
class Client:
    """A `WriteValidator` that sends accepted records to their `address` and never rejects dead letters.

    The whole batch is sent, so records after a partition's stop offset may already have been delivered,
    and are redelivered on resume.
    """

    address: Column
    connect: ConnectFn

    def refusals(self, candidates_df: DataFrame, step: Step) -> DataFrame:
        message_cols = {
            "_address": self.address,
            "_key": F.col("out_key"),
            "_value": F.col("out_value"),
        }
        valid_df = (
            candidates_df.filter(isnull("error"))
            .withColumns(message_cols)
            .select(*POSITION_COLUMNS, *message_cols)
        )
        return (
            _send_rows(valid_df, self.connect)
            .filter(isnotnull("refusal"))
            .select(*POSITION_COLUMNS, "refusal")
        )

    def settle(self, processed_df: DataFrame, step: Step) -> None:
        """No-op: the destination tracks its own usage."""


def deliver(outcomes_df: DataFrame, address: Column, connect: ConnectFn) -> DataFrame:
    """Send accepted records to their address and return one outcome per position, with rejected ones marked dead.

    Sending is a side effect of evaluating the result, so materialize it once. A retried task resends
    its records, so delivery is at-least-once.
    """
    message_cols = {
        "_address": address,
        "_key": F.col("new_key").cast("binary"),
        "_value": codec.encode(F.col("payload")).cast("binary"),
    }
    is_accepted = steps.has_status(steps.ACCEPTED)
    is_rejected = isnotnull("refusal")
    results_df = _send_rows(
        outcomes_df.withColumns(
            {name: when(is_accepted, col) for name, col in message_cols.items()}
        ),
        connect,
    )
    status = when(is_rejected, steps.DEAD).otherwise(F.col("status"))
    return results_df.withColumns(
        {"status": status, "error": coalesce("refusal", "error")}
    ).select(*outcomes_df.columns)


@contextmanager
def inboxes(root: str) -> Iterator[SendFn]:
    """Yield a send function that writes JSON Lines files to one folder per address, at any URI Arrow supports.

    Each line holds a message's `key`, `src_partition`, `src_offset` and `value`. Files are named by
    content hash, so resending the same batch is idempotent.
    """
    fs, base_path = FileSystem.from_uri(root)

    def to_json_line(message: Message) -> bytes:
        key = json.dumps(
            None if message.key is None else message.key.decode(errors="replace")
        ).encode()
        return b'{"key":%b,"src_partition":%d,"src_offset":%d,"value":%b}\n' % (
            key,
            *message[2:],
            message.value,
        )

    def send(address: str | None, messages: list[Message]) -> None:
        folder = (
            f"{base_path}/unaddressed"
            if address is None
            else f"{base_path}/to-{quote(address, safe='')}"
        )
        content = b"".join(map(to_json_line, messages))
        temp_path = f"{folder}/.{uuid4().hex}"
        fs.create_dir(folder)
        with fs.open_output_stream(temp_path) as file:
            file.write(content)
        fs.move(temp_path, f"{folder}/{hashlib.sha256(content).hexdigest()}.jsonl")

    yield send


def _send_rows(df: DataFrame, connect: ConnectFn) -> DataFrame:
    """Send the rows with a non-null `_value` and add a `refusal` column with the error for rejected rows.

    Each task opens one connection and sends at most one Arrow batch per call. A high-volume address is
    spread across tasks.
    """

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with connect() as send:
            for batch in batches:
                results = []
                rows = zip(
                    *(
                        batch[name].to_pylist()
                        for name in ("_address", "_key", "_value", *POSITION_COLUMNS)
                    )
                )
                for (address, should_send), group in groupby(
                    rows, key=lambda row: (row[0], row[2] is not None)
                ):
                    messages = [Message(*row[1:]) for row in group]
                    results += [
                        (
                            _try_send_batch(send, address, messages)
                            if should_send
                            else (None, None)
                        )
                    ] * len(messages)
                error_types, error_messages = (
                    pa.array(column, pa.string()) for column in zip(*results)
                )
                yield batch.append_column("_refusal", error_types).append_column(
                    "_reason", error_messages
                )

    partitioned_df = deduplicate_and_repartition(
        df.withColumn("_is_sent", isnotnull("_value")), "_is_sent", "_address"
    )
    schema = StructType(
        [
            *partitioned_df.schema,
            *(StructField(name, StringType()) for name in ("_refusal", "_reason")),
        ]
    )
    error = steps.error(
        steps.PRODUCTION, steps.SINK_STAGE, F.col("_refusal"), F.col("_reason")
    )
    return partitioned_df.mapInArrow(send_batches, schema).withColumn(
        "refusal", when(isnotnull("_refusal"), error)
    )


def _try_send_batch(
    send: SendFn, address: str | None, messages: list
) -> tuple[str | None, str | None]:
    try:
        send(address, messages)
    except OSError as error:
        code = error.errno or {
            PermissionError: errno.EACCES,
            TimeoutError: errno.ETIMEDOUT,
        }.get(type(error))
        return ERROR_TYPE_BY_ERRNO.get(code, "sink_refused"), repr(error)
    return None, None
