"""Vectorized parsing of regular payloads on executors, one Arrow batch at a time.

In a regular payload, brackets and commas appear only as delimiters, so it can be parsed by splitting on them. This is
several times cheaper than Spark's JSON reader, which ``payloads`` uses for the rest. Both produce the same arrays.
"""

import re
from collections.abc import Callable, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from stormledger.functions.payloads import DATES_KEY
from stormledger.session import register_module_by_value

register_module_by_value(__name__)

# Exclude a bare -0: the JSON reader parses it as an integer and drops the sign.
_NUMBER_PATTERN = r"(?:-(?!0[,\]]))?+(?:0|[1-9]\d{0,30}+)(?:\.\d{1,30}+)?+"
_ELEMENT_PATTERN = (
    _NUMBER_PATTERN + r"""|'[\w ./+-]{0,60}+'|"[\w ./+-]{0,60}+"|None|null"""
)
_FIELD_PATTERN = rf"""(?:'\w{{1,200}}+'|"\w{{1,200}}+"): ?+\[(?:(?:{_ELEMENT_PATTERN})(?:, ?+(?!\])|(?=\])))*+\]"""
_REGULAR_PAYLOAD_PATTERN = rf"\A\{{{_FIELD_PATTERN}(?:, ?+{_FIELD_PATTERN})*+\}}\z"

_DECIMAL_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def is_regular_payload(payload: Column) -> Column:
    """Check whether a payload is a well-formed dict of arrays with only numbers, nulls and short, simple strings."""
    return payload.rlike(_REGULAR_PAYLOAD_PATTERN)


def parse_regular_payloads(
    payloads: pa.Array, metrics: Sequence[str]
) -> list[pa.ListArray]:
    """Parse regular payloads into a list array of dates, followed by one numeric list array per metric.

    Null payloads, missing keys and invalid elements yield null. For duplicate keys, the last occurrence is used.
    """
    fields = pc.split_pattern(pc.ascii_rtrim(payloads, "]}"), "]")
    row_indices = fields.value_parent_indices().to_numpy()
    kv_pairs = pc.split_pattern(fields.flatten(), "[")
    keys = pc.ascii_trim(pc.list_element(kv_pairs, 0), "{,: '\"")
    raw_values = pc.list_element(kv_pairs, 1)

    def extract_field(key: str, parse: Callable[[pa.Array], pa.Array]) -> pa.ListArray:
        match_indices = np.flatnonzero(
            pc.equal(keys, key).to_numpy(zero_copy_only=False)
        )
        last_indices = np.full(len(payloads), -1)
        np.maximum.at(last_indices, row_indices[match_indices], match_indices)
        lists = pc.split_pattern(
            raw_values.take(pa.array(last_indices, mask=last_indices < 0)), ","
        )
        encoded = lists.values.dictionary_encode()
        values = parse(pc.ascii_trim(pc.ascii_ltrim(encoded.dictionary, " "), "'\""))
        return pa.ListArray.from_arrays(
            lists.offsets, values.take(encoded.indices), mask=lists.is_null()
        )

    return [
        extract_field(DATES_KEY, _parse_dates),
        *(extract_field(metric, _parse_numbers) for metric in metrics),
    ]


def _parse_numbers(texts: pa.Array) -> pa.Array:
    numbers = pc.if_else(
        pc.match_substring_regex(texts, _DECIMAL_PATTERN), texts, None
    ).cast(pa.float64())
    return pc.if_else(pc.is_finite(numbers), numbers, None)


def _parse_dates(texts: pa.Array) -> pa.Array:
    return pa.array(list(map(_parse_date, texts.to_pylist())), pa.date32())


def _parse_date(text: str) -> date | None:
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None
