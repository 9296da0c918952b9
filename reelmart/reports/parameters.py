"""Validators and filters for shared report parameters."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.cells import WHITESPACE

VALID_YEARS = range(1870, 2101)


def validate_year(year: int | None) -> int:
    if year not in VALID_YEARS:
        raise ValueError(
            f"a year from {VALID_YEARS[0]} to {VALID_YEARS[-1]} is needed, not {year!r}"
        )
    return year


def validate_text(text: str | None, label: str) -> str:
    """Strip leading and trailing whitespace, raising ``ValueError`` if the text is missing or blank."""
    stripped = (text or "").strip(WHITESPACE)
    if not stripped:
        raise ValueError(f"{label} must not be blank")
    return stripped


def validate_choice(value: str, choices: Collection[str], label: str) -> str:
    if value not in choices:
        raise ValueError(f"{label} must be one of {', '.join(choices)}, not {value!r}")
    return value


def year_filter(column: Column, year: int | None) -> Column:
    """Return a predicate that matches ``year``, or every row if no year is given."""
    return F.lit(True) if year is None else column == validate_year(year)
