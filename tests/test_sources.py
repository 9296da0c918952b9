import csv
import gzip
import io
import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelmart.errors import MissingColumnsError, MissingInputError, PipelineError
from reelmart.sources import diary_csv, text_files
from reelmart.sources.inputs import Inputs
from reelmart.sources.layouts import DIARY_LAYOUT, DUMP_LAYOUTS
from reelmart.staging import queries
from tests.support import assert_matches_sql, assert_rows, select


def read_archived_cells(input_dir: str, layout) -> list[tuple]:
    return select(
        input_dir,
        f"SELECT {', '.join(layout.cells)} FROM {layout.raw_table} ORDER BY line_no",
    )


@pytest.mark.parametrize("layout", DUMP_LAYOUTS, ids=lambda layout: layout.table)
def test_dump_loaded_from_tsv_matches_archive(spark, odd_inputs, tmp_path, layout):
    rows = [
        ["\\N" if value is None else value for value in row]
        for row in read_archived_cells(odd_inputs, layout)
    ]
    first_part = [layout.header, *rows[:20]]
    second_part = [row[::-1] for row in [layout.header, *rows[20:]]]
    (tmp_path / f"{layout.file_stem}.1.tsv").write_text(
        "\n".join(map("\t".join, first_part)), "utf-8"
    )
    compressed = gzip.compress("\r\n".join(map("\t".join, second_part)).encode())
    (tmp_path / f"{layout.file_stem}.2.tsv.gz").write_bytes(compressed)

    loaded_df = getattr(queries, f"load_{layout.table}")(spark, str(tmp_path))
    assert_matches_sql(loaded_df, odd_inputs, f"SELECT * FROM {layout.table}")


@pytest.mark.parametrize("link_column", ["URI", "Service URI"])
def test_diary_loaded_from_csv_matches_archive(
    spark, odd_inputs, tmp_path, link_column
):
    rows = read_archived_cells(odd_inputs, DIARY_LAYOUT)
    header = [link_column if name == "URI" else name for name in DIARY_LAYOUT.header]
    for name, part in {"diary.1.csv": rows[:50], "diary.2.csv": rows[50:]}.items():
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([header, *part])

    renumbered_sql = """
        SELECT position AS diary_id, diary.* EXCLUDE (diary_id) FROM diary
        JOIN (SELECT line_no, row_number() OVER (ORDER BY line_no) AS position FROM raw_diary) ON line_no = diary_id
    """
    assert_matches_sql(
        queries.load_diary(spark, str(tmp_path)), odd_inputs, renumbered_sql
    )


@pytest.mark.parametrize(
    ("line_ends", "lines_per_chunk", "split_bytes"),
    [
        (["\r\n"], 1, 2000),
        (["\n"], 100_000, 2000),
        (["\r"], 7, 2000),
        (["\r\n", "\n", "\r"], 100_000, 2**27),
        (["\r", "\n", "\r\n"], 7, 777),
    ],
)
def test_csv_parsing_matches_stdlib_across_line_endings_and_splits(
    spark, settings, monkeypatch, tmp_path, line_ends, lines_per_chunk, split_bytes
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    monkeypatch.setattr(diary_csv, "LINES_PER_CHUNK", lines_per_chunk)
    # Synthetic edge-case fields designed to break a line-based parser.
    fields = ["", " a ", '7" disc', "#\\", '"a,b"', '""""']
    fields += ['"\n"', '"\n\n,"', '",""\r\n"",\n"""', '"x\n""\n,""y"', '"\r"']
    rng = random.Random(lines_per_chunk)
    records = [
        ",".join(rng.choices(fields, k=rng.choice([0, 3, 8, 8, 9]))) for _ in range(400)
    ]
    text = (
        line_ends[0]
        + ",".join(DIARY_LAYOUT.header)
        + "".join(rng.choice(line_ends) + row for row in records)
    )
    (tmp_path / "diary.csv").write_bytes(text.encode())

    _, *rows = filter(None, csv.reader(io.StringIO(text, newline="")))
    expected = [
        (row_number, *(row + [""] * 8)[:8])
        for row_number, row in enumerate(rows, start=1)
    ]
    assert_rows(Inputs(spark, str(tmp_path)).raw("diary").fillna(""), expected)


@pytest.mark.parametrize("record_lines", [3, 100_000])
def test_unclosed_quote_fails_diary_load(spark, monkeypatch, tmp_path, record_lines):
    monkeypatch.setattr(diary_csv, "MAX_RECORD_LINES", record_lines)
    (tmp_path / "diary.csv").write_text(
        ",".join(DIARY_LAYOUT.header) + '\n,A\n,"B\n' + ",C\n" * 20
    )
    with pytest.raises(
        PipelineError, match="diary.csv: a quote in line 3 is never closed"
    ):
        queries.load_diary(spark, str(tmp_path))


def test_line_numbers_are_preserved_across_file_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    files = {
        "a b+[1]{x}%20.tsv": ["" if n % 7 == 3 else f'"line {n}' for n in range(900)],
        "Ü.tsv": ["header", "x" * 5000, "end"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", "utf-8")
    (tmp_path / "other.TSV").write_text("not read")

    expected = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    assert_rows(Inputs(spark, str(tmp_path)).tsv_files("*.tsv").lines, expected)


def test_corrupt_or_empty_file_is_marked_unreadable_and_excluded(spark, tmp_path):
    (tmp_path / "title.crew.good.tsv").write_text("tconst\tdirectors\twriters\ntt1\n")
    (tmp_path / "title.crew.empty.tsv").touch()
    # Deliberately truncate a synthetic gzip file to simulate corruption.
    compressed = gzip.compress("\n".join(map(str, range(50_000))).encode())
    (tmp_path / "title.crew.cut off.tsv.gz").write_bytes(
        compressed[: len(compressed) // 2]
    )

    files = Inputs(spark, str(tmp_path)).tsv_files("*.tsv")
    assert set(files.unreadable) == {"title.crew.empty.tsv", "title.crew.cut off.tsv"}
    assert files.lines.count() == 2
    with pytest.raises(PipelineError, match="cut off"):
        queries.load_crew(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("load", "file_name", "content", "missing"),
    [
        (
            queries.load_ratings,
            "title.ratings.tsv",
            "tconst\tnumvotes\ntt1\t5\n",
            ["averageRating", "numVotes"],
        ),
        (
            queries.load_diary,
            "diary.csv",
            "Date,Name,Year,URI,Rating,Rewatch\n",
            ["Tags", "Watched Date"],
        ),
    ],
)
def test_missing_header_columns_fail_load_before_any_write(
    spark, tmp_path, load, file_name, content, missing
):
    (tmp_path / file_name).write_text(content)
    with pytest.raises(MissingColumnsError) as exc_info:
        load(spark, str(tmp_path), str(tmp_path / "warehouse"))
    assert exc_info.value.names == missing
    assert not (tmp_path / "warehouse").exists()


def test_invalid_header_fails_dump_load_before_scanning_lines(
    spark, monkeypatch, tmp_path
):
    monkeypatch.delattr(text_files, "scan_lines")
    (tmp_path / "title.crew.tsv").write_text(
        "tconst\tdirectors\twriters\ntt1\n", "utf-8-sig"
    )
    (tmp_path / "title.crew.x.tsv.gz").write_bytes(
        gzip.compress(b"tconst\twriters\rtt2")
    )
    with pytest.raises(
        MissingColumnsError, match="title.crew.x.tsv lacks required columns: directors$"
    ):
        queries.load_crew(spark, str(tmp_path))


def test_tsv_alongside_archive_raises_error_with_file_name(
    spark, odd_inputs, tmp_path, warehouse
):
    input_dir = shutil.copytree(odd_inputs, tmp_path / "inputs")
    queries.load_crew(spark, str(input_dir), warehouse.root)
    (input_dir / "title.crew.2.tsv").write_text("tconst\tdirectors\twriters\ntt1\n")
    with pytest.raises(
        PipelineError, match="title.crew.2.tsv: it lies beside the archive raw_crew"
    ):
        queries.load_crew(spark, str(input_dir), warehouse.root)
    with pytest.raises(
        PipelineError, match="title.crew.2.tsv: it lies beside the archive tsv_lines"
    ):
        Inputs(spark, str(input_dir)).tsv_listing("*.tsv")


def test_archive_with_missing_columns_fails_load(spark, tmp_path):
    pq.write_table(
        pa.table({"line_no": [1], "tconst": ["tt1"]}), tmp_path / "raw_crew.parquet"
    )
    with pytest.raises(MissingColumnsError, match="directors, dump_date, writers"):
        queries.load_crew(spark, str(tmp_path))


def test_missing_input_raises_error(spark, tmp_path, odd_inputs):
    loaders = (
        queries.load_names,
        queries.load_diary,
        queries.load_basics_from_files,
        queries.load_deliveries_in_turn,
    )
    for load in loaders:
        with pytest.raises(MissingInputError):
            load(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        Inputs(spark, odd_inputs).tsv_files("*.csv").rows()


def test_header_only_file_loads_as_empty_table(spark, tmp_path):
    (tmp_path / "title.crew.tsv").write_text("tconst\tdirectors\twriters\n")
    (tmp_path / "diary.csv").write_text(
        ",".join(DIARY_LAYOUT.header) + "\n", "utf-8-sig"
    )
    assert (
        queries.load_crew(spark, str(tmp_path)).count()
        == queries.load_diary(spark, str(tmp_path)).count()
        == 0
    )


def test_load_discovers_new_archive_partitions(spark, tmp_path, warehouse):
    for line_no, dump_date in enumerate(["2026-01-05", "2026-01-12"]):
        partition_dir = tmp_path / "raw_crew.parquet" / f"dump_date={dump_date}"
        partition_dir.mkdir(parents=True)
        row = {
            "line_no": [line_no],
            "tconst": [f"tt{line_no}"],
            "directors": [dump_date],
            "writers": ["\\N"],
        }
        pq.write_table(pa.table(row), partition_dir / "rows.parquet")
        crew_df = queries.load_crew(spark, str(tmp_path), warehouse.root)
    assert_rows(crew_df, [("tt0", "2026-01-05", None), ("tt1", "2026-01-12", None)])
