"""Parsing of the ``daily`` payload: a dictionary of parallel arrays with one element per forecast day.

Payloads arrive as JSON or as a Python dict repr, with single quotes and ``None``. Spark's JSON reader
parses them and detects syntax errors. It would miss trailing text, nested arrays and values under keys
outside the requested schema, so a regex validates the payload's structure first.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormledger.functions.control import bind, first_matching_label
from stormledger.functions.numbers import parse_number

DATES_KEY = "time"
KEYED_FIELDS = ["text", "further_keys"]

# All quantifiers are possessive, so matching takes linear time and constant stack space for any input length.
_QUOTED_STRING_PATTERN = r"'(?:[^'\\]++|\\.)*+'" + "|" + r'"(?:[^"\\]++|\\.)*+"'
_PYTHON_LITERAL_PATTERN = (
    rf"""\G((?:[^'"NTF]++|{_QUOTED_STRING_PATTERN})*+)(?:None|True|False)"""
)
_LEADING_DECIMAL_POINT_PATTERN = (
    rf"""\G((?:[^'".]++|{_QUOTED_STRING_PATTERN}|(?<=[\w.])\.)*+)\.(?=\d)"""
)
# Matches a leading plus sign, a trailing decimal point or a trailing comma. Groups capture the text to preserve.
_REDUNDANT_SYNTAX_PATTERN = rf"({_QUOTED_STRING_PATTERN}|[\[{{]\s*+,)|(?<=[\[,\s])\+(?=[\d.])|(?<![\w.]|[eE][+-])(\d++)\.(?![\d.])|,(?=\s*+[\]}}])"

# Outside quotes, require one enclosing pair of braces and an array or null after each colon; no arrays elsewhere.
_STRUCTURE_TEMPLATE = (
    r"\A\s*+\{(?:[-0123456789., \]]++|:\s*+(?:\[|None|null)|%s)*+\}\s*+\z"
)
_STRUCTURE_PATTERN = _STRUCTURE_TEMPLATE % rf"""{_QUOTED_STRING_PATTERN}|[^'":\[{{}}]"""
# Same structure, but only keys and dates are quoted. This is the service's usual response format.
_PLAIN_STRUCTURE_PATTERN = (
    _STRUCTURE_TEMPLATE % r"""['"](?:\d{4}-\d\d-\d\d['"]|\w++['"](?=:))|None|null"""
)
# Same structure, allowing any quoted string that contains neither an escape nor the word None.
_SIMPLE_STRUCTURE_PATTERN = (
    _STRUCTURE_TEMPLATE
    % r"""'(?:[^'\\N]++|N(?!one))*+'|"(?:[^"\\N]++|N(?!one))*+"|None|null"""
)

_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def parse_text_payload(payload: Column, metrics: Sequence[str]) -> Column:
    """Parse a payload into a struct of ``dates`` (strings) and ``values`` (one numeric array per metric).

    Plain payloads are parsed directly as doubles. Others are parsed as strings first, which is slower but keeps one
    invalid element from invalidating the rest. A null payload yields null arrays; a malformed one yields null.
    """
    payload = F.coalesce(payload, F.lit("{}"))

    def build_schema(element_type: str) -> str:
        fields = ", ".join(f"`{metric}` array<{element_type}>" for metric in metrics)
        return f"struct<{DATES_KEY} array<string>, {fields}>"

    def build_struct(parsed: Column, values: Column) -> Column:
        return F.when(
            parsed.isNotNull(),
            F.struct(parsed[DATES_KEY].alias("dates"), values.alias("values")),
        )

    def get_metric_arrays(parsed: Column) -> Column:
        return F.array(*(parsed[metric] for metric in metrics))

    parsed_doubles = F.when(
        payload.rlike(_PLAIN_STRUCTURE_PATTERN),
        _parse_json_strict(_replace_none_with_null(payload), build_schema("double")),
    )
    parsed_strings = _parse_payload(payload, build_schema("string"))
    return F.coalesce(
        bind(
            parsed_doubles,
            lambda parsed: build_struct(parsed, get_metric_arrays(parsed)),
        ),
        bind(
            parsed_strings,
            lambda parsed: build_struct(
                parsed, _parse_number_arrays(get_metric_arrays(parsed))
            ),
        ),
    )


def parse_struct_payload(
    payload: Column, fields: Sequence[str], metrics: Sequence[str]
) -> Column:
    """Like ``parse_text_payload``, but for a payload that is already a struct with the given fields."""
    keys = (DATES_KEY, *metrics)
    dates, *metric_arrays = (
        (payload[key] if key in fields else F.lit(None)).cast("array<string>")
        for key in keys
    )
    return F.struct(
        dates.alias("dates"),
        _parse_number_arrays(F.array(*metric_arrays)).alias("values"),
    )


def parse_payload_by_keys(payload: Column, keys: Column, width: int) -> Column:
    """Like ``parse_text_payload``, but with per-row keys. Pad ``values`` to ``width`` with arrays of nulls."""

    def build_struct(parsed: Column) -> Column:
        dates = parsed[DATES_KEY]
        padding = F.array_repeat(
            F.array_repeat(F.lit(None).cast("double"), day_count(dates)),
            width - F.size(keys),
        )
        values = F.concat(
            _parse_number_arrays(F.transform(keys, lambda key: parsed[key])), padding
        )
        return F.when(
            parsed.isNotNull(), F.struct(dates.alias("dates"), values.alias("values"))
        )

    return bind(all_lists(F.coalesce(payload, F.lit("{}"))), build_struct)


def may_have_unknown_keys(payload: Column, known_keys: Sequence[str]) -> Column:
    """Check, without parsing, for a colon not preceded by one of ``known_keys``, which must be plain words."""
    keys_pattern = "|".join(
        quote + key + quote for quote in "'\"" for key in known_keys
    )
    return ~payload.rlike(
        rf"""\A(?:[^:'"]++|(?<=[{{,\s])(?:{keys_pattern}):|['"])*+\z"""
    )


def all_lists(payload: Column) -> Column:
    """Parse a payload into a map of verbatim keys to string arrays. Return null for null or malformed input."""
    return _parse_payload(payload, "map<string, array<string>>")


def day_count(values: Column) -> Column:
    """Return the array length, counting a missing, null or empty array as one null element."""
    return F.greatest(F.array_size(values), F.lit(1))


def defect(parsed: Column, num_metrics: int) -> Column:
    """Return the reason a parsed payload can't be exploded ('unreadable' or 'ragged'), or null if it can.

    A payload is ragged if any of its first ``num_metrics`` metric arrays differs in length from the dates array.
    """
    num_days = day_count(parsed["dates"])
    is_ragged = F.exists(
        F.slice(parsed["values"], 1, num_metrics),
        lambda values: day_count(values) != num_days,
    )
    return first_matching_label({"unreadable": parsed.isNull(), "ragged": is_ragged})


def _parse_payload(payload: Column, schema: str) -> Column:
    """Parse a payload with ``schema``; null if malformed. Normalizing costs more than parsing, so it is tried last."""
    return F.coalesce(
        F.when(
            payload.rlike(_SIMPLE_STRUCTURE_PATTERN),
            _parse_json_strict(_replace_none_with_null(payload), schema),
        ),
        F.when(
            payload.rlike(_STRUCTURE_PATTERN),
            _parse_json_strict(_as_json(payload), schema),
        ),
    )


def _replace_none_with_null(payload: Column) -> Column:
    return F.replace(payload, F.lit("None"), F.lit("null"))


def _as_json(payload: Column) -> Column:
    """Normalize unquoted Python-only syntax to JSON: None/True/False (all to null), .5, 5., +4 and trailing commas."""
    payload = F.regexp_replace(payload, _PYTHON_LITERAL_PATTERN, "$1null")
    return F.regexp_replace(
        F.regexp_replace(payload, _REDUNDANT_SYNTAX_PATTERN, "$1$2"),
        _LEADING_DECIMAL_POINT_PATTERN,
        r"$1\0.",
    )


def _parse_number_arrays(arrays: Column) -> Column:
    return F.transform(arrays, lambda strings: F.transform(strings, parse_number))


def _parse_json_strict(text: Column, schema: str) -> Column:
    """Like ``from_json``, but return null instead of a partial result if any of the input is malformed."""
    wrapped = F.concat(F.lit('{"content":'), text, F.lit("}"))
    parsed = F.from_json(wrapped, f"content {schema}, malformed string", _JSON_OPTIONS)
    return bind(
        parsed,
        lambda envelope: F.when(envelope["malformed"].isNull(), envelope["content"]),
    )
