"""SQL expression builders for parsing delimited text and JSON. All regexes run in linear time."""

from __future__ import annotations

from holdfast.functions.sql import literal

WHITESPACE = " \t\r\n\f\v"

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"

_JSON_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_JSON_STRING_VALUE_PATTERN = rf'\G((?:[^"]++|"{_JSON_STRING_BODY_PATTERN}"(?=\s*+:))*+)"({_JSON_STRING_BODY_PATTERN})"'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_STRING_MARKER = "~"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace. Spark's ``trim`` only removes spaces."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def is_decimal(text: str) -> str:
    """Check for a decimal number with an optional exponent. A cast would also accept 'NaN' and '1d'."""
    return f"({text} RLIKE {literal(_DECIMAL_PATTERN)})"


def is_bigint(text: str) -> str:
    """Check for an optionally signed integer that fits in 64 bits."""
    return f"({text} RLIKE {literal(_INTEGER_PATTERN)} AND try_cast({text} AS BIGINT) IS NOT NULL)"


def decimal_or_null(text: str) -> str:
    """Cast the text to a double, or return null if it is not a decimal number."""
    return f"if({is_decimal(text)}, try_cast({text} AS DOUBLE), NULL)"


def split_fields(line: str, quote_char: str) -> str:
    """Split a line on unquoted commas, preserving quotes. An unclosed quote extends to the end of the line."""
    field_pattern = (
        f",((?:[^,{quote_char}]++|{quote_char}[^{quote_char}]*+{quote_char}?)*+)"
    )
    quote_aware_split = (
        f"regexp_extract_all(concat(',', {line}), {literal(field_pattern)}, 1)"
    )
    return f"if(contains({line}, {literal(quote_char)}), {quote_aware_split}, split({line}, ','))"


def unquote_csv_field(field: str) -> str:
    """Remove the enclosing double quotes from a CSV field and unescape doubled quotes inside them."""
    quoted_pattern = literal('"((?:[^"]++|"")*+)"?')
    return f"""if(contains({field}, '"'), replace(regexp_replace({field}, {quoted_pattern}, '$1'), '""', '"'), {field})"""


def parse_csv_field(field: str) -> str:
    """Return the unquoted value of a CSV field, or null if it is empty."""
    return f"""if({field} IN ('', '"', '""'), NULL, {unquote_csv_field(field)})"""


def unquote_arff_field(field: str) -> str:
    """Trim an ARFF field and remove its single quotes."""
    return f"replace({trim_whitespace(field)}, {literal(chr(39))})"


def parse_arff_field(field: str) -> str:
    """Return the unquoted value of an ARFF field, or null for an unquoted question mark."""
    return f"if({trim_whitespace(field)} = '?', NULL, {unquote_arff_field(field)})"


def parse_json_object(text: str, schema: str) -> str:
    """Parse a JSON object into a struct of the string fields in ``schema``; null unless the entire text is valid.

    ``from_json`` ignores trailing content and does not distinguish "1" from 1. To work around this, the
    document is parsed as the first of two array elements, and its string values are prefixed with a marker.
    Read the fields with ``json_string_or_null``, ``json_entries`` or, for numbers, ``decimal_or_null``.
    """
    marked = f"""regexp_replace({text}, {literal(_JSON_STRING_VALUE_PATTERN)}, '$1"{_STRING_MARKER}$2"')"""
    elements = f"""from_json(concat('[', {marked}, ',"end"]'), 'ARRAY<STRING>', {_STRICT_JSON_OPTIONS})"""
    is_valid = "size(parts) = 2 AND parts[1] = 'end' AND startswith(parts[0], '{')"
    return _bind_variable(
        "parts",
        elements,
        f"if({is_valid}, from_json(parts[0], {literal(schema)}), NULL)",
    )


def json_string_or_null(value: str) -> str:
    """Extract a string value from a ``parse_json_object`` field, or return null for any other JSON type."""
    return f"if(startswith({value}, '{_STRING_MARKER}'), substring({value}, 2), NULL)"


def json_entries(value: str) -> str:
    """Convert an object-valued ``parse_json_object`` field to (key, value) entries, keeping the last of duplicate keys."""
    entries = f"reverse(map_entries(from_json(if(startswith({value}, '{{'), {value}, NULL), 'MAP<STRING, STRING>')))"
    return _bind_variable(
        "pairs",
        entries,
        "filter(pairs, (pair, i) -> array_position(pairs.key, pair.key) = i + 1)",
    )


def json_member(entries: str, key: str) -> str:
    """Look up a key in the result of ``json_entries``, returning null if it is missing."""
    return f"get(filter({entries}, member -> member.key = {key}), 0).value"


def _bind_variable(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, so it is evaluated once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"
