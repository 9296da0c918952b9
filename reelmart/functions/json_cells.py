"""Type inference and JSON serialization for cells of schemaless files.

Like the rules in ``cells``, these map SQL expressions to SQL expressions. Numbers are normalized as strings
rather than cast, so integers of any length keep their full precision in the output document.
"""

from collections.abc import Mapping

from reelmart.functions.cells import NULL_MARKER, strip_whitespace

CELL_TYPES = ("null", "boolean", "integer", "decimal", "json", "text")

_STRICT_JSON = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxNestingDepth', '{2**31 - 1}', 'maxNumLen', '{2**31 - 1}')"""

_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'


def _is_json(value: str) -> str:
    """Check whether the string is exactly one JSON value.

    Spark's parser ignores trailing content, so the string is embedded twice, as an object member and as an
    array element, before a sentinel field that is read only if everything before it parses. No trailing
    content is valid in both positions. Well-formed JSON strings are emptied first, because no option raises
    the parser's limit on field name length.
    """
    value = f"""regexp_replace({value}, r'{_JSON_STRING}', '""')"""

    def parses_when_wrapped(prefix: str, suffix: str) -> str:
        wrapped = (
            f"""concat('{{"cell":{prefix}', {value}, '{suffix},"reached":true}}')"""
        )
        return f"from_json({wrapped}, 'reached BOOLEAN', {_STRICT_JSON}).reached"

    return (
        parses_when_wrapped('{"member":', "}") + " AND " + parses_when_wrapped("[", "]")
    )


def _case_by_type(value: str, exprs_by_type: Mapping[str, str]) -> str:
    """Build a CASE expression on the stripped value's type. Numbers start with a character from '-' to '9'."""
    return rf"""CASE
        WHEN {value} IS NULL OR {value} IN ('', {NULL_MARKER}) THEN {exprs_by_type["null"]}
        WHEN {value} >= '-' AND {value} < ':' THEN CASE
            WHEN {value} RLIKE r'\A-?[0-9]++\z' THEN {exprs_by_type["integer"]}
            WHEN {value} RLIKE r'\A-?(?:[0-9]++\.[0-9]*+|\.[0-9]++)\z' THEN {exprs_by_type["decimal"]}
            ELSE {exprs_by_type["text"]} END
        WHEN octet_length({value}) IN (4, 5) AND {value} RLIKE r'(?i)\A(true|false)\z' THEN {exprs_by_type["boolean"]}
        WHEN ({value} LIKE '[%]' OR {value} LIKE '{{%}}') AND {_is_json(value)} THEN {exprs_by_type["json"]}
        ELSE {exprs_by_type["text"]} END"""


def cell_type(value: str) -> str:
    """Return the first type in ``CELL_TYPES`` that matches a stripped cell."""
    return _case_by_type(
        value, {cell_type: f"'{cell_type}'" for cell_type in CELL_TYPES}
    )


def json_string(value: str) -> str:
    """Quote and escape text as a JSON string."""
    return f"btrim(to_json(array({value})), '[]')"


def json_value(value: str) -> str:
    """Serialize a stripped cell as JSON of its inferred type: '007' becomes 7 and '-.5' becomes -0.5."""
    unpadded = rf"regexp_replace({value}, r'\A(-?)0+(?=[0-9])', '$1')"
    with_integer_part = rf"regexp_replace({unpadded}, r'(?<![0-9])\.', '0.')"
    return _case_by_type(
        value,
        {
            "null": "'null'",
            "boolean": f"string(octet_length({value}) = 4)",
            "integer": unpadded,
            "decimal": rf"regexp_replace({with_integer_part}, r'\.\z', '.0')",
            "json": value,
            "text": json_string(value),
        },
    )


def json_object(quoted_names: str, cells: str) -> str:
    """Build a JSON object from an array of JSON-quoted field names and the matching array of raw cells.

    Missing trailing cells become null, and cells with a null field name are omitted.
    """
    values = f"transform({cells}, cell -> {strip_whitespace('cell')})"
    fields = f"zip_with({quoted_names}, {values}, (name, value) -> concat(name, ':', {json_value('value')}))"
    return f"concat('{{', array_join({fields}, ','), '}}')"
