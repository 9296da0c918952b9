"""Row-by-row, pure Python reference implementation of the drop folder rules, used to compute expected results."""

import json
import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

from reelmart.functions.cells import WHITESPACE
from tests.support import select


class FolderRow(NamedTuple):
    line_no: int
    file_name: str
    target: str
    cells: dict[str, str | None]
    fits: bool


def parse_strict_json(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)


def to_canonical_json(value) -> str:
    """Serialize to JSON with sorted keys, so equal values of the same type produce identical strings."""
    return json.dumps(value, sort_keys=True)


def infer_typed_value(cell: str | None) -> tuple[str, object]:
    text = (cell or "").strip(WHITESPACE)
    if text[:1] in ("[", "{"):
        try:
            return "json", parse_strict_json(text)
        except ValueError:
            return "text", text
    digit_pattern = re.sub("[0-9]+", "0", text.removeprefix("-"))
    if digit_pattern in ("0", "0.", ".0", "0.0"):
        return (
            ("integer", int(text)) if digit_pattern == "0" else ("decimal", float(text))
        )
    boolean_literals = {"true": ("boolean", True), "false": ("boolean", False)}
    return (
        ("null", None)
        if text in ("", "\\N")
        else boolean_literals.get(text.lower(), ("text", text))
    )


def document(cells: dict[str, str | None]) -> str:
    return to_canonical_json(
        {name: infer_typed_value(cell)[1] for name, cell in cells.items()}
    )


def parse_id(cell: str | None) -> str | None:
    return None if cell in ("", "\\N") else cell


def read_folder_rows(input_dir: str) -> Iterator[FolderRow]:
    """Yield the rows of all TSV files in load order."""
    sql = "SELECT file_name, target, line_no, line_text FROM tsv_lines JOIN folder_files USING (file_name)"
    for _, file_lines in groupby(
        sorted(select(input_dir, sql)), key=lambda line: line[0]
    ):
        header = next(file_lines)[3].split("\t")
        for file_name, target, line_no, text in file_lines:
            cells = text.split("\t")
            if text:
                cells_by_column = dict(
                    zip(header, cells + [None] * len(header), strict=False)
                )
                yield FolderRow(
                    line_no,
                    file_name,
                    target,
                    cells_by_column,
                    len(cells) <= len(header),
                )


def with_canonical_json(df) -> list[tuple]:
    """Collect and sort the rows, normalizing the JSON string in the last column with ``to_canonical_json``."""
    return sorted(
        (*row[:-1], to_canonical_json(parse_strict_json(row[-1])))
        for row in df.collect()
    )
