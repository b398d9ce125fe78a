"""Helpers for resizing Arrow batches within tasks and viewing their strings as zero-copy NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SLICE_BYTES = 1 << 20
MAX_SLICE_ROWS = 1 << 14

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[dict | pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, reordering and casting the named columns it yields to match ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_and_cast(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(columns).select(arrow_schema.names).cast(arrow_schema)

    return df.mapInArrow(apply_and_cast, schema)


def slice_batches(
    batches: Batches,
    column: str,
    max_bytes: int = MAX_SLICE_BYTES,
    max_rows: int = MAX_SLICE_ROWS,
) -> Batches:
    """Slice batches to at most ``max_rows`` rows and ``max_bytes`` in ``column``. A larger value gets its own batch."""
    for batch in batches:
        _, offsets = flatten_bytes(batch[column])
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, side="right")
                - 1
                - start
            )
            num_rows = min(max(rows_within_limit, 1), max_rows)
            yield batch.slice(start, num_rows)
            start += num_rows


def coalesce_batches(batches: Batches, min_rows: int) -> Batches:
    """Merge batches so that all but the last have at least ``min_rows`` rows. Never yields an empty batch."""
    pending, num_rows = [], 0
    for batch in batches:
        pending.append(batch)
        num_rows += len(batch)
        if num_rows >= min_rows:
            merged = pa.concat_batches(pending)
            pending = []
            num_rows = 0
            yield merged
    if num_rows:
        yield pa.concat_batches(pending)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no ``key`` group spans batches. Assumes that groups are small and contiguous."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        keys = batch[key].to_numpy()
        last_group_start = int(np.argmax(keys == keys[-1]))
        pending = [batch.slice(last_group_start)]
        if last_group_start:
            yield batch.slice(0, last_group_start)
    yield from pending


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    _, offsets_buffer, data_buffer = strings.buffers()
    if not len(strings) or data_buffer is None:
        return np.zeros(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    is_large_type = strings.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large_type else np.int32,
        strings.offset + len(strings) + 1,
    )
    offsets = offsets[strings.offset :].astype(np.int64)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(offsets: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine ragged columns that share ``offsets`` into a list-of-structs array."""
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), pa.record_batch(fields).to_struct_array()
    )
