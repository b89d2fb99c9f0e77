"""Batching billions of small records into a few compressed rows for shuffling.

A Spark row costs tens of bytes and about a microsecond per shuffle, several times the cost of
the token it would hold. A message is one row containing all of a task's records for one ``slot``.
Spark partitions, shuffles, stores and recovers messages like any other rows.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard

from stayframe.llm.arrays import iter_group_indices

MESSAGE_SCHEMA = "slot int, sender int, payload binary"


def partition_into_messages(
    records: np.ndarray, slots: np.ndarray, sender: int = 0
) -> pa.Table:
    """Partition records into one message per non-empty slot, preserving their order."""
    slot_payloads = [
        (slot, pack(records.take(rows))) for slot, rows in iter_group_indices(slots)
    ]
    return build_messages(slot_payloads, sender)


def build_messages(slot_payloads: list[tuple[int, bytes]], sender: int = 0) -> pa.Table:
    """Build a table with ``MESSAGE_SCHEMA`` from ``(slot, payload)`` pairs."""
    return pa.table(
        {
            "slot": pa.array([slot for slot, _ in slot_payloads], pa.int32()),
            "sender": pa.array([sender] * len(slot_payloads), pa.int32()),
            "payload": pa.array([payload for _, payload in slot_payloads], pa.binary()),
        }
    )


def unpack_messages(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack all messages into one record array, ordered by sender."""
    return np.concatenate(
        [
            np.empty(0, dtype),
            *(records for _, records in iter_messages(messages, dtype)),
        ]
    )


def iter_messages(
    messages: pa.Table, dtype: np.dtype
) -> Iterable[tuple[int, np.ndarray]]:
    """Yield ``(sender, records)`` for each message, ordered by sender."""
    senders = messages["sender"].to_numpy()
    for row in np.argsort(senders):
        yield int(senders[row]), unpack(messages["payload"][row].as_py(), dtype)


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given fields, zero-filling the rest."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def pack(records: np.ndarray) -> bytes:
    """Compress records field by field.

    Unsigned fields hold hashes, which repeat as whole values and are left intact. Other fields
    are split into byte planes, because the high bytes of counts are nearly all zero.
    """
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=records.nbytes)
    blocks = []
    for view in _field_byte_views(records):
        blocks.append(compressor.compress(view.tobytes()))
        blocks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join(blocks) + compressor.flush()


def unpack(payload: bytes, dtype: np.dtype) -> np.ndarray:
    """Decompress a payload produced by :func:`pack` back into records."""
    raw = zstandard.decompress(payload)
    records = np.empty(len(raw) // dtype.itemsize, dtype)
    offset = 0
    for view in _field_byte_views(records):
        view[...] = np.frombuffer(raw, view.dtype, view.size, offset).reshape(
            view.shape
        )
        offset += view.nbytes
    return records


def _field_byte_views(records: np.ndarray) -> Iterable[np.ndarray]:
    """Yield a view of each field in the layout used for compression."""
    as_bytes = records.view(np.uint8).reshape(len(records), records.itemsize)
    for name, (dtype, offset) in records.dtype.fields.items():
        yield (
            records[name]
            if dtype.kind == "u"
            else as_bytes[:, offset : offset + dtype.itemsize].T
        )
