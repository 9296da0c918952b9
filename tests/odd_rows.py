"""Generate small synthetic raw tables that consist mostly of edge cases.

Cells are sampled from small pools of edge-case values, so duplicate keys, orphaned foreign keys, name
collisions and ranking ties occur far more often than in real data.
"""

import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelmart import examples
from reelmart.sources.layouts import LAYOUTS

MISSING = [None, "\\N", ""]
TITLES = [f"tt{number}" for number in range(1, 61)] + [" tt1", "TT2", *MISSING]
PEOPLE = [f"nm{number}" for number in range(1, 25)] + [
    examples.DIRECTOR_ID,
    " nm1",
    "none",
    *MISSING,
]
NUMBERS = [
    "1",
    "2",
    "3",
    "01",
    " 2 ",
    "\u20033\xa0",
    "0",
    "-1",
    "+1",
    "1.0",
    "2147483648",
    "٣",
    *MISSING,
]
YEARS = ["1999"] * 8 + [
    "1998",
    "2000",
    "1949",
    "1950",
    "1980",
    "2010",
    "2020",
    "0",
    "2147483647",
    "19x9",
    *MISSING,
]
FILMS = [
    *[
        examples.FILM,
        examples.FILM.upper(),
        f" {examples.FILM} ",
        examples.SERIES,
        examples.SERIES.upper(),
    ],
    *[
        "Éclair",
        "ÉCLAIR",
        "Eclair",
        '"Unclosed',
        "a, b",
        "It",
        "I",
        "𝔘p",
        "ﬃ",
        "long " * 900,
        *MISSING,
    ],
]
NAMES = [
    *(name for _, name in examples.PEOPLE),
    *[
        examples.DIRECTOR.upper(),
        f"{examples.DIRECTOR} Jr.",
        f"\u2003{examples.DIRECTOR}, Jr.",
    ],
    *["Ann", "ann", "Ann ", "Zoë", "𝔘ma", "ﬃon", *MISSING],
]
GENRES = [
    "Sci-Fi",
    "Drama, sci fi",
    "fi,SCI",
    "SciFi",
    "Sci-Fiction",
    "Drama",
    *MISSING,
]
DATES = [
    *[
        "2024-01-31",
        "2024-1-5",
        " 2024-02-29 ",
        "2024-12-31",
        "2023-12-31",
        "2025-01-01",
        "0987-06-05",
    ]
    * 3,
    *[
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "2024-01",
        "2024-01-05T10",
        " \\N ",
        " ",
        *MISSING,
    ],
]
TAGS = [
    "cinema",
    " Cinema",
    "a",
    "",
    " ",
    "\tb",
    "all",
    "1999",
    "x" * 100,
    "x" * 100 + "1",
    "X" * 100 + "2",
]
CELLS = [
    *[
        "tt1",
        "tt2",
        " tt1",
        "007",
        "-0",
        "-00.50",
        ".5",
        "-3.",
        ".",
        "-",
        "+7",
        "1e3",
        "1.2.3",
        "9" * 40,
        "٣",
    ],
    *[
        "TRUE",
        " false\xa0",
        "null",
        "",
        " ",
        "\\N",
        " \\N",
        'say "hi" \\',
        "\x01",
        "ü𝔘",
        "[]",
        "{}",
        "[x]",
        "[1,]",
    ],
    *[
        '{"a": [1, null]}',
        '{"a":1,"a":2}',
        "{'a': 1}",
        "[1] [2]",
        "[1],[2]",
        '{},"b":{}',
        "[NaN]",
        "[01]",
        "[1]]",
    ],
]


def _build_value_pools(rng: random.Random) -> dict[str, list]:
    def generate_delimited_lists(values: list) -> list:
        non_null_values = [value for value in values if value is not None]
        return [
            ",".join(rng.choices(non_null_values, k=rng.randint(1, 4)))
            for _ in range(40)
        ] + MISSING

    return {
        "tconst": TITLES,
        "title_id": TITLES,
        "parent_tconst": ["tt1"] * 30 + ["tt2"] * 10 + TITLES,
        "nconst": ["nm1"] * 10 + PEOPLE,
        "title_type": ["movie"] * 8
        + ["tvSeries", "tvMiniSeries", "tvEpisode", "Movie", *MISSING],
        "primary_title": FILMS,
        "original_title": FILMS,
        "title": FILMS,
        "film_name": [
            *FILMS,
            "Eclairs",
            "Éclat",
            "Xy",
            "Up",
            "two\nlines",
            examples.FILM[:-1],
        ],
        "primary_name": NAMES,
        "is_adult": ["0"] * 12 + ["1", " -2 ", "+0", "9" * 30, "no", *MISSING],
        "start_year": YEARS,
        "film_year": YEARS,
        "genres": GENRES,
        "average_rating": [
            "8",
            "7.9",
            "6.0",
            "+4.",
            "3.9",
            ".5",
            "7e0",
            "10",
            "10.1",
            "NaN",
            "6,5",
            *MISSING,
        ],
        "num_votes": [
            "10000",
            "10000",
            "9999",
            "50000",
            "2147483647",
            "0",
            "-5",
            *MISSING,
        ],
        "ordering": [*NUMBERS, *map(str, range(4, 12))],
        "region": ["US", "US", "us", "na", *MISSING],
        "language": ["en", "en", "na", *MISSING],
        "category": [
            *[
                "actor",
                "actress",
                "ACTOR",
                "director",
                "writer",
                "editor",
                "composer",
                "cinematographer",
            ],
            *["director_of_photography", *MISSING],
        ],
        "job": [
            "Co-Editor and Composer",
            "2nd unit Director Of Photography",
            "a::b",
            *MISSING * 3,
        ],
        "characters": ['["Ann"]', '["Bo', *MISSING],
        "directors": generate_delimited_lists(PEOPLE),
        "writers": generate_delimited_lists(PEOPLE),
        "known_for_titles": generate_delimited_lists(TITLES),
        "entry_date": DATES,
        "watched_date": [*DATES, *MISSING * 4],
        "entry_uri": [
            "https://diary.example/1",
            "https://diary.example/2",
            "It",
            *MISSING,
        ],
        "rating": ["0.5", "3.5", " 4 ", "5", "-1", "1e2", "1e999", "5d", *MISSING],
        "rewatch": ["Yes", " y ", "TRUE", "no", *MISSING * 5],
        "tags": generate_delimited_lists(TAGS),
    }


def _generate_drop_folder_lines(
    rng: random.Random, value_pools: dict[str, list]
) -> list[tuple[str, str]]:
    basics_column_map = dict(
        zip(LAYOUTS["basics"].header, LAYOUTS["basics"].cells, strict=True)
    )
    headers = {
        "title.basics.z.tsv": list(basics_column_map),
        "title.basics.tsv": ["tconst", "remark", *reversed(basics_column_map)],
        "title.basics.narrow.tsv": ["tconst", "TitleType", "genres "],
        "title.ratings.1.TSV": ["tconst", "averageRating"],
        "Odd Notes (1).tsv": ["note", "tconst", 'a "b"', "", "note"],
        "odd notes 1.tsv": ["tconst", "note"],
        "Ü+[1]%20_.tsv": ["note"],
        "blank header.tsv": [""],
    }
    lines = [("title.crew.bare.tsv", "tconst\tdirectors\twriters")]
    for file_name, header in headers.items():
        lines.append((file_name, "\t".join(header)))
        is_basics_file = file_name.startswith("title.basics")
        column_pools = [
            (
                value_pools.get(basics_column_map.get(field), NUMBERS)
                if is_basics_file
                else CELLS
            )
            for field in header
        ]
        for _ in range(120):
            cells = [rng.choice(pool) or "" for pool in [*column_pools, CELLS]]
            cell_count = rng.choice(
                [len(header)] * 8 + [len(header) + 1, rng.randrange(len(header) + 1)]
            )
            lines.append((file_name, "\t".join(cells[:cell_count])))
    return lines


def write_edge_case_inputs(output_dir: Path, seed: int = 7) -> None:
    """Write the eight raw tables and the drop folder lines to Parquet, with rows shuffled out of ingestion order."""
    rng = random.Random(seed)
    value_pools = _build_value_pools(rng)
    row_counts = {"names": 45, "akas": 400, "principals": 900, "diary": 500}
    fixed_rows = {
        "basics": [
            ("tt1", "tvSeries", examples.SERIES),
            ("tt2", "tvMiniSeries", examples.SERIES.upper()),
        ],
        "names": [(examples.DIRECTOR_ID, examples.DIRECTOR)],
    }

    def write_shuffled_table(
        name: str, rows: list[dict], column_types: dict[str, pa.DataType]
    ) -> None:
        rng.shuffle(rows)
        table = pa.Table.from_pylist(rows, pa.schema(column_types))
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=100)

    for table, layout in LAYOUTS.items():
        rows = [
            dict(zip(layout.cells, cells, strict=False))
            for cells in fixed_rows.get(table, [])
        ]
        for _ in range(row_counts.get(table, 110)):
            rows.append(
                {
                    column: rng.choice(value_pools.get(column, NUMBERS))
                    for column in layout.cells
                }
            )
        for row_index, row in enumerate(rows):
            row.update(
                line_no=row_index**3 - 5,
                dump_date=date(2026, 1, rng.choice([5, 5, 12, 19])),
            )
        metadata_types = {"line_no": pa.int64()} | (
            {} if table == "diary" else {"dump_date": pa.date32()}
        )
        write_shuffled_table(
            layout.raw_table,
            rows,
            metadata_types | dict.fromkeys(layout.cells, pa.string()),
        )

    first_batch = _generate_drop_folder_lines(rng, value_pools)
    candidate_lines = _generate_drop_folder_lines(rng, value_pools)
    second_batch = [
        line
        for line in candidate_lines
        if line[0] not in ("title.basics.z.tsv", "title.basics.tsv")
    ]
    for table, batch in {
        "tsv_lines": first_batch,
        "tsv_lines_later": [*second_batch, ("Title.Basics.tsv", "tconst")],
    }.items():
        lines = [
            {"line_no": 2 * n, "file_name": name, "line_text": text}
            for n, (name, text) in enumerate(batch)
        ]
        write_shuffled_table(
            table,
            lines,
            {"line_no": pa.int64(), "file_name": pa.string(), "line_text": pa.string()},
        )
