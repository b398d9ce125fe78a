"""Cleaning steps applied within a task to Arrow batches of complete time series.

The rows of a series (payloads, or days once exploded) are contiguous, in arrival order, and share a ``series`` id.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stormledger.functions.regular_payloads import parse_regular_payloads
from stormledger.schemas import METRICS
from stormledger.session import register_module_by_value

register_module_by_value(__name__)


def rebatch_by_series(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Add a ``series`` id to rows sorted by ``keys``, carrying over each batch's last series so it is never split."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        series_ids = np.append(
            0, np.cumsum(_detect_key_changes(rows.select(keys).to_struct_array()))
        )
        last_series_start = np.searchsorted(series_ids, series_ids[-1])
        if last_series_start:
            yield _with_columns(rows, {"series": pa.array(series_ids)}).slice(
                0, last_series_start
            )
        pending = [rows.slice(last_series_start)]
    for rows in pending:
        yield _with_columns(rows, {"series": pa.repeat(0, len(rows))})


def decode_regular_payloads(
    payloads: pa.RecordBatch, metrics: Sequence[str]
) -> pa.RecordBatch:
    """Parse ``regular_text`` into the list columns and ``defect``. Payloads without it are already parsed."""
    is_regular = _not_null_mask(payloads["regular_text"])
    row_indices = np.arange(len(payloads))
    columns = {}
    if is_regular.any():
        parsed = parse_regular_payloads(payloads["regular_text"], metrics)
        day_counts, *metric_lengths = (
            np.maximum(_lengths(column), 1) for column in parsed[: 1 + len(METRICS)]
        )
        is_ragged = (np.array(metric_lengths) != day_counts).any(axis=0)
        take_indices = pa.array(
            np.where(is_regular, row_indices + len(row_indices), row_indices),
            mask=is_ragged,
        )
        for name, column in zip(["given_date", *metrics], parsed):
            columns[name] = pa.concat_arrays(
                [payloads[name], column.cast(payloads[name].type)]
            ).take(take_indices)
        defects = pa.array([None, "ragged"], payloads["defect"].type).take(
            is_ragged.astype(np.int8)
        )
        columns["defect"] = pc.if_else(is_regular, defects, payloads["defect"])
    return _with_columns(payloads.drop_columns("regular_text"), columns)


def split_series_by_defect(payloads: pa.RecordBatch) -> pa.RecordBatch:
    """Split each series by ``defect`` so that invalid payloads cannot affect valid days."""
    defects = payloads["defect"].dictionary_encode(null_encoding="encode")
    if len(defects.dictionary) == 1:
        return payloads
    series_ids = (
        payloads["series"].to_numpy() * len(defects.dictionary)
        + defects.indices.to_numpy()
    )
    return _with_columns(payloads, {"series": pa.array(series_ids)}).take(
        np.argsort(series_ids, kind="stable")
    )


def explode_days(payloads: pa.RecordBatch) -> pa.RecordBatch:
    """Explode each payload to one row per ``given_date`` (at least one). ``day_index`` is null if ``defect`` is set."""
    day_counts = np.maximum(_lengths(payloads["given_date"]), 1)
    payload_indices = np.repeat(np.arange(len(day_counts)), day_counts)
    day_indices = (
        np.arange(len(payload_indices))
        - (np.cumsum(day_counts) - day_counts)[payload_indices]
    )

    def explode_column(column: pa.Array) -> pa.Array:
        if not pa.types.is_list(column.type):
            return column.take(payload_indices)
        lengths = _lengths(column)
        flat_indices = (np.cumsum(lengths) - lengths)[payload_indices] + day_indices
        return column.flatten().take(
            pa.array(flat_indices, mask=day_indices >= lengths[payload_indices])
        )

    days = pa.record_batch(
        list(map(explode_column, payloads.columns)), names=payloads.column_names
    )
    return _with_columns(
        days,
        {
            "day_index": pa.array(
                day_indices, pa.int32(), mask=_not_null_mask(days["defect"])
            )
        },
    )


def fill_missing_dates(days: pa.RecordBatch) -> pa.RecordBatch:
    """Forward-fill missing dates, adding one day per row. Leading nulls are backfilled with the first valid date."""
    epoch_days = _to_epoch_days(days["given_date"])
    is_valid = _not_null_mask(days["given_date"])
    prev_idx, next_idx = _find_valid_neighbours(days, is_valid)
    filled = np.where(
        prev_idx >= 0,
        epoch_days[prev_idx] + np.arange(len(days)) - prev_idx,
        epoch_days[next_idx],
    )
    dates = pa.array(
        filled.astype(np.int32), mask=(prev_idx < 0) & (next_idx < 0)
    ).cast(pa.date32())
    repair_codes = np.select([is_valid, prev_idx >= 0, next_idx >= 0], [0, 1, 2], 3)
    labels = pa.array(["kept", "forward", "backward", "none"], days["defect"].type)
    return _with_columns(
        days, {"forecast_date": dates, "repair": labels.take(repair_codes)}
    )


def first_occurrences(days: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate by series and ``forecast_date`` (including null), keeping the first row and counting ``copies``."""
    keys = (days["series"].to_numpy() << 33) + _to_epoch_days(days["forecast_date"])
    _, first_indices, counts = np.unique(keys, return_index=True, return_counts=True)
    order = np.argsort(first_indices)
    return _with_columns(
        days.take(first_indices[order]), {"copies": pa.array(counts[order], pa.int64())}
    )


def interpolate_values(days: pa.RecordBatch, metrics: Sequence[str]) -> pa.RecordBatch:
    """Linearly interpolate missing and infinite values. Leading and trailing gaps take the nearest valid value."""
    filled = {}
    fill_counts = np.zeros(len(days), np.int32)
    for metric in metrics:
        y = days[metric].to_numpy(zero_copy_only=False, writable=True)
        is_valid = np.isfinite(y)
        prev_idx, next_idx = _find_valid_neighbours(days, is_valid)
        source_idx = np.maximum(prev_idx, next_idx)
        x = np.flatnonzero(~is_valid & (prev_idx >= 0) & (next_idx >= 0))
        x0 = prev_idx[x]
        x1 = next_idx[x]
        y = y[source_idx]
        y[x] = (y[x1] - y[x0]) / (x1 - x0) * (x - x0) + y[x0]
        filled[metric] = pa.array(y, mask=source_idx < 0)
        fill_counts += ~is_valid & (source_idx >= 0)
    return _with_columns(days, filled | {"filled_values": pa.array(fill_counts)})


def _find_valid_neighbours(
    days: pa.RecordBatch, is_valid: np.ndarray
) -> list[np.ndarray]:
    """Return each row's previous and next valid row index in its series, including the row itself; -1 if none."""
    series_ids = days["series"].to_numpy()
    row_indices = np.arange(len(days))
    prev_idx = np.maximum.accumulate(np.where(is_valid, row_indices, 0))
    next_idx = np.minimum.accumulate(
        np.where(is_valid, row_indices, len(row_indices) - 1)[::-1]
    )[::-1]
    return [
        np.where(is_valid[idx] & (series_ids[idx] == series_ids), idx, -1)
        for idx in (prev_idx, next_idx)
    ]


def _detect_key_changes(key: pa.Array) -> np.ndarray:
    """Flag keys that differ from the previous one. As in ``groupBy``, null == null, NaN == NaN and -0.0 == 0.0."""
    if pa.types.is_struct(key.type):
        return np.any([_detect_key_changes(field) for field in key.flatten()], axis=0)
    codes = key.dictionary_encode(null_encoding="encode").indices.to_numpy()
    return (codes[1:] != codes[:-1]) & pc.not_equal(key[1:], key[:-1]).fill_null(
        True
    ).to_numpy(zero_copy_only=False)


def _to_epoch_days(dates: pa.Array) -> np.ndarray:
    """Convert dates to days since the Unix epoch, mapping null to a sentinel greater than any date."""
    return dates.cast(pa.int32()).cast(pa.int64()).fill_null(2**31).to_numpy()


def _lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _not_null_mask(values: pa.Array) -> np.ndarray:
    return values.is_valid().to_numpy(zero_copy_only=False)


def _with_columns(days: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(days.column_names, days.columns)) | columns)
