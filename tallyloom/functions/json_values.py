"""Strict JSON parsing with Spark's built-in parser. Arguments and return values are SQL expressions.

On its own, ``from_json`` ignores trailing content and returns the same string for ``5`` and ``"5"``. Two steps work
around this. First, :func:`to_tagged_value` prefixes every string, including keys, with the type tag ``s``, so the first
character of a value identifies its type. Second, each document is parsed with an appended end marker, which appears in
the expected position only if the document ended correctly. A document cannot forge the marker, because the marker's key
is untagged. Numbers are quoted without a tag, since the parser would otherwise convert them through a double.
"""

_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_UP_TO_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
_NUMBER_TOKEN = (
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)
_MAX_KEY_LENGTH = 50_000
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"
_END_MARKER = '{"end":0}'
_DOCUMENT = "parsed.pair[0]"
_NEXT = "get(parsed.pair, 1)"


def to_tagged_value(document: str) -> str:
    """Convert JSON text to a *tagged value*, the representation used by the other functions in this module."""
    with_tagged_strings = f"""regexp_replace({document}, r'{_STRING_TOKEN}', '"s$1"')"""
    return f"""regexp_replace({with_tagged_strings}, r'{_UP_TO_NUMBER}{_NUMBER_TOKEN}', '$1"$2"')"""


def object_entries(value: str) -> str:
    """Return the ``key`` and tagged ``value`` of each member, or null unless the input is a single valid JSON object.

    For duplicate keys, the last value is kept.
    """
    keys = f"map_keys({_DOCUMENT})"
    entries = f"map_entries({_DOCUMENT})"
    last_per_key = f"filter({entries}, (e, i) -> NOT array_contains(slice({keys}, i + 2, size({keys})), e.key))"
    deduplicated = (
        f"IF(size(array_distinct({keys})) < size({keys}), {last_per_key}, {entries})"
    )
    untagged = f"transform({deduplicated}, e -> named_struct('key', substr(e.key, 2), 'value', e.value))"
    return _parse_strict(
        value, "map<string,string>", _END_MARKER, f"{_NEXT}['end']", untagged
    )


def get_member(value: str, key: str) -> str:
    """Return the last tagged value for ``key``, or null if the key is missing or the input is not a JSON object."""
    return _parse_strict(
        value,
        _struct_schema(key),
        _END_MARKER,
        f"{_NEXT}.end",
        f"{_DOCUMENT}.{_quote_field_name(key)}",
    )


def array_of_objects(value: str, *keys: str) -> str:
    """Parse a JSON array of objects into structs of the tagged values for ``keys``. Return null for other input."""
    fields = ", ".join(
        f"{_sql_string_literal(key)}, e.{_quote_field_name(key)}" for key in keys
    )
    elements = f"transform({_DOCUMENT}, e -> named_struct({fields}))"
    return _parse_strict(
        value,
        f"array<{_struct_schema(*keys)}>",
        f"[{_END_MARKER}]",
        f"get({_NEXT}, 0).end",
        elements,
    )


def as_string(value: str) -> str:
    """Return the decoded text of a JSON string, or null for other values."""
    return f"IF(startswith({value}, 's'), substr({value}, 2), NULL)"


def as_number(value: str, sql_type: str) -> str:
    """Cast a JSON number to ``sql_type``. Other values return null, including quoted numbers because of their tag."""
    return f"try_cast({value} AS {sql_type})"


def as_integer(value: str, sql_type: str = "int") -> str:
    """Cast a quoted or unquoted integer to ``sql_type``. Return null on overflow and for other values."""
    return rf"IF({value} RLIKE r'^s?[+-]?[0-9]+\z', try_cast(trim(LEADING 's' FROM {value}) AS {sql_type}), NULL)"


def _parse_strict(
    value: str, sql_type: str, marker: str, marker_value: str, result_expr: str
) -> str:
    """Evaluate ``result_expr`` over ``_DOCUMENT`` if ``value`` parses without errors and the end marker follows it.

    The parser recovers from some errors, but still populates the corrupt-record field. It also reports an error for
    keys over its length limit. Such a document may be valid JSON, so fail the job rather than silently drop it.
    """
    schema = _sql_string_literal(f"pair array<{sql_type}>, fault string")
    parsed = f"""from_json(concat('{{"pair":[', {value}, ',{marker}]}}'), {schema}, {_STRICT_JSON_OPTIONS})"""
    is_valid = f"parsed.fault IS NULL AND {marker_value} IS NOT NULL"
    key_too_long = (
        rf"""parsed.fault RLIKE r'"s(?:[^"\\]|\\.){{{_MAX_KEY_LENGTH},}}+"\s*:'"""
    )
    on_error = f"IF({key_too_long}, raise_error('a JSON key has {_MAX_KEY_LENGTH} characters or more'), NULL)"
    return f"transform(array({parsed}), parsed -> IF({is_valid}, {result_expr}, {on_error}))[0]"


def _struct_schema(*keys: str) -> str:
    return f"struct<end:string,{','.join(f'{_quote_field_name(key)}:string' for key in keys)}>"


def _quote_field_name(key: str) -> str:
    return "`s" + key.replace("`", "``") + "`"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
