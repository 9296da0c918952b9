"""Parsing rules that convert raw string cells to typed values.

Each rule maps a SQL expression, usually a column name, to another SQL expression, so rules compose and
one ``selectExpr`` can parse a whole table. No rule raises on malformed input, with ANSI mode on or off.
Casts are guarded by a regex because Spark accepts values that the dumps do not allow, such as '+7' or '5d'.
"""

from collections.abc import Callable

ParseRule = Callable[[str], str]

# The marker for missing values in the dumps, as a SQL literal.
NULL_MARKER = r"r'\N'"

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(cell: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"btrim({cell}, '{WHITESPACE}')"


def _matches_pattern(cell: str, pattern: str) -> str:
    """Check whether the entire cell matches the pattern, ignoring surrounding whitespace."""
    return (
        rf"{cell} RLIKE r'\A\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z'"
    )


def _cast_if_matches(cell: str, pattern: str, sql_type: str) -> str:
    """Cast the cell if it matches the pattern. Stripping is slow, so only padded cells are stripped."""
    return (
        rf"CASE WHEN {cell} RLIKE r'\A(?:{pattern})\z' THEN try_cast({cell} AS {sql_type}) "
        f"WHEN {_matches_pattern(cell, pattern)} THEN try_cast({strip_whitespace(cell)} AS {sql_type}) END"
    )


def text(cell: str) -> str:
    """Convert the null marker to null. Other values, including padded and empty strings, are unchanged."""
    return f"CASE WHEN {cell} <> {NULL_MARKER} THEN {cell} END"


def filled_text(cell: str) -> str:
    """Strip the cell, returning null for the null marker or a blank string."""
    return f"nullif({strip_whitespace(text(cell))}, '')"


def identifier(cell: str) -> str:
    """Return the cell unchanged, or null if it is empty or the null marker."""
    return f"CASE WHEN {cell} NOT IN ('', {NULL_MARKER}) THEN {cell} END"


def whole_number(cell: str) -> str:
    """Parse unsigned ASCII digits as a 32-bit integer; null if invalid or out of range."""
    return _cast_if_matches(cell, "[0-9]++", "INT")


def positive_number(cell: str) -> str:
    """Parse a positive integer, for columns where 0 means unknown; null otherwise."""
    return _cast_if_matches(cell, "0*+[1-9][0-9]*+", "INT")


def _parse_double(cell: str) -> str:
    return _cast_if_matches(
        cell, r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?", "DOUBLE"
    )


def finite_number(cell: str) -> str:
    """Parse a decimal number with optional sign and exponent; null if it is invalid or overflows a double."""
    return f"CASE WHEN abs({_parse_double(cell)}) < double('infinity') THEN {_parse_double(cell)} END"


def score_out_of_ten(cell: str) -> str:
    """Parse a decimal number from 0 to 10 inclusive; null otherwise."""
    return f"CASE WHEN {_parse_double(cell)} BETWEEN 0 AND 10 THEN {_parse_double(cell)} END"


def integer_flag(cell: str) -> str:
    """Parse zero as false and any other integer, of any size, as true; null otherwise."""
    return f"CASE WHEN {_matches_pattern(cell, '[+-]?[0-9]++')} THEN {cell} RLIKE '[1-9]' END"


def bit_flag(cell: str) -> str:
    """Parse 1 as true and 0 as false; null otherwise."""
    return f"CASE WHEN {_matches_pattern(cell, '[01]')} THEN contains({cell}, '1') END"


def yes_flag(cell: str) -> str:
    """Parse yes, true, 1 or y (case-insensitive) as true and everything else, including null, as false."""
    return f"coalesce({_matches_pattern(cell, '(?i:yes|true|1|y)')}, false)"


def calendar_date(cell: str) -> str:
    """Parse a year-month-day date with a one- or two-digit month and day; null if invalid."""
    return _cast_if_matches(cell, "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "DATE")
