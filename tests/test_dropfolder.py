import gzip
import json
import logging
import shutil
from collections import defaultdict
from pathlib import Path

import pytest

from reelmart.dropfolder import queries
from reelmart.dropfolder.load import load_documents
from reelmart.dropfolder.preview import profile_cell_types
from reelmart.dropfolder.rows import target_name
from reelmart.dropfolder.targets import STORE_NAME, TargetStore
from reelmart.errors import DataProblem, MissingInputError
from reelmart.session import create_small_dataframe
from reelmart.sources import text_files
from reelmart.sources.tsv import TsvFiles
from reelmart.staging.queries import load_basics_from_files
from reelmart.staging.rules import BASICS
from tests.plain_python import (
    document,
    read_folder_rows,
    infer_typed_value,
    parse_id,
    with_canonical_json,
)
from tests.support import assert_rows, column, get_final_plan, select, build_staging_df


def files(spark, **lines_by_file: list[str]) -> TsvFiles:
    numbered_lines = [
        (f"{name}.tsv", n, text)
        for name, lines in lines_by_file.items()
        for n, text in enumerate(lines, start=1)
    ]
    return TsvFiles.of_lines(
        create_small_dataframe(
            spark, numbered_lines, "file_name STRING, line_no BIGINT, line_text STRING"
        )
    )


def read_stored_documents(warehouse) -> list[tuple]:
    rows = TargetStore(warehouse).documents().collect()
    return sorted(
        (row.target, row.doc_id or "", json.loads(row.document)["v"]) for row in rows
    )


def test_documents_match_reference(spark, any_inputs):
    latest_by_key = {}
    for row in (row for row in read_folder_rows(any_inputs) if row.fits):
        doc_id = parse_id(row.cells.get("tconst"))
        latest_by_key[row.target, doc_id or row.line_no] = (
            *row[:3],
            doc_id,
            document(row.cells),
        )
    assert with_canonical_json(
        queries.folder_to_documents(spark, any_inputs)
    ) == sorted(latest_by_key.values())


def test_messages_match_reference(spark, any_inputs):
    rows = [row for row in read_folder_rows(any_inputs) if row.fits]
    expected = [
        (*row[:2], parse_id(row.cells.get("tconst")), document(row.cells))
        for row in rows
    ]
    assert with_canonical_json(queries.folder_to_messages(spark, any_inputs)) == sorted(
        expected
    )


def test_headers_over_broadcast_limit_use_shuffle_join(
    spark, odd_inputs, settings, monkeypatch
):
    expected = queries.folder_cell_types(spark, odd_inputs).collect()
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(text_files, "MAX_BROADCAST_BYTES", 0)
    shuffle_join_df = queries.folder_cell_types(spark, odd_inputs)
    assert "Broadcast" not in get_final_plan(shuffle_join_df)
    assert_rows(shuffle_join_df, expected)


def test_cell_types_match_reference(spark, any_inputs):
    groups = defaultdict(list)
    for row in (row for row in read_folder_rows(any_inputs) if row.fits):
        for name, cell in row.cells.items():
            cell_type, value = infer_typed_value(cell)
            groups[row.file_name, name, cell_type].append(value)

    def get_min_max(cell_type: str, values: list) -> tuple:
        return (
            (float(min(values)), float(max(values)))
            if cell_type in ("integer", "decimal")
            else (None, None)
        )

    expected = [
        (*group_key, len(values), *get_min_max(group_key[2], values))
        for group_key, values in groups.items()
    ]
    assert_rows(queries.folder_cell_types(spark, any_inputs), expected)


def test_loads_basics_from_ragged_files(spark, any_inputs, caplog):
    header = BASICS.layout.header
    rows = [
        row
        for row in read_folder_rows(any_inputs)
        if row.file_name.startswith("title.basics.")
    ]
    cells = [
        [row.cells[name] for name in header]
        for row in rows
        if set(header) <= set(row.cells)
    ]
    assert_rows(
        load_basics_from_files(spark, any_inputs),
        build_staging_df(spark, "basics", *cells).collect(),
    )
    assert "narrow.tsv is refused: its header lacks endYear" in caplog.text


def test_target_name_sanitizes_file_names(spark):
    expected_targets = {
        "A  b(1).v2.tsv": "a-b-1-.v2",
        "_Ü_.tsv": "dataset",
        ".tsv": "dataset",
        "x" * 300 + ".tsv": "x" * 255,
    }
    files_df = create_small_dataframe(
        spark, [(name,) for name in expected_targets], "file_name STRING"
    )
    assert_rows(files_df.select("file_name", target_name("")), expected_targets.items())


@pytest.mark.parametrize(
    ("options", "expected", "reasons"),
    [
        (
            {},
            [
                ("a", "1", "new"),
                ("a", "2", "old"),
                ("a", "3", "new"),
                ("b", "1", "old"),
                ("c", "1", "new"),
            ],
            [],
        ),
        (
            {"replace": False},
            [
                ("a", "1", "old"),
                ("a", "2", "old"),
                ("a", "3", "new"),
                ("b", "1", "old"),
                ("c", "1", "new"),
            ],
            ["id_exists"],
        ),
        (
            {"targets": "append"},
            [
                ("a", "1", "new"),
                ("a", "2", "old"),
                ("a", "3", "new"),
                ("b", "1", "old"),
            ],
            ["no_target"],
        ),
        (
            {"targets": "recreate", "replace": False},
            [
                ("a", "1", "new"),
                ("a", "3", "new"),
                ("b", "1", "old"),
                ("c", "1", "new"),
            ],
            [],
        ),
    ],
)
def test_second_load_respects_write_options(
    spark, warehouse, options, expected, reasons
):
    load_documents(
        files(spark, a=["id\tv", "1\told", "2\told"], b=["id\tv", "1\told"]),
        warehouse,
        "id",
        "",
    )
    second_batch = files(spark, a=["v\tid", "new\t1", "new\t3"], c=["id\tv", "1\tnew"])
    result = load_documents(second_batch, warehouse, "id", "", **options)
    assert read_stored_documents(warehouse) == expected
    assert (column(result.refused, "reason"), result.exit_status) == (
        reasons,
        2 if reasons else 0,
    )


def test_second_load_matches_reference_in_all_write_modes(spark, any_inputs, tmp_path):
    shutil.copyfile(
        f"{any_inputs}/tsv_lines_later.parquet", tmp_path / "tsv_lines.parquet"
    )
    first_batch, second_batch = (
        [row for row in read_folder_rows(str(input_dir)) if row.fits]
        for input_dir in (any_inputs, tmp_path)
    )
    last_file_by_target = dict(
        select(
            str(tmp_path),
            "SELECT target, max(file_name) FROM folder_files GROUP BY target",
        )
    )
    expected = []
    for mode in ("append", "create", "recreate"):
        input_rows = [(1, row) for row in first_batch] + [
            (2, row) for row in second_batch
        ]
        documents = {}
        for load_no, row in input_rows:
            doc_id = parse_id(row.cells.get("tconst"))
            key = row.target, doc_id or (load_no, row.line_no)
            dropped_by_recreate = row.target in last_file_by_target and (
                load_no,
                row.file_name,
            ) != (2, last_file_by_target[row.target])
            if not (mode == "recreate" and dropped_by_recreate) and not (
                mode == "create" and load_no == 2 and key in documents
            ):
                documents[key] = mode, load_no, *row[:3], doc_id, document(row.cells)
        expected += documents.values()
    assert with_canonical_json(queries.folder_second_load(spark, any_inputs)) == sorted(
        expected
    )


def test_recreating_target_defers_compaction_until_most_documents_are_stale(
    spark, warehouse
):
    load_documents(
        files(spark, a=["id\tv", "1\told"], b=["id\tv", "1\tb", "2\tb"]),
        warehouse,
        "id",
        "",
    )
    [initial_part] = warehouse.index(STORE_NAME).version().parts
    load_documents(
        files(spark, a=["id\tv", "2\tnew"]), warehouse, "id", "", targets="recreate"
    )
    assert warehouse.index(STORE_NAME).version().parts[0] == initial_part
    load_documents(files(spark, b=["id"]), warehouse, "id", "", targets="recreate")
    assert (
        read_stored_documents(warehouse) == [("a", "2", "new")]
        and warehouse.index(STORE_NAME).row_count() == 1
    )


def test_rows_without_id_are_appended_per_load_but_not_duplicated_on_retry(
    spark, warehouse, stop_at
):
    load_documents(files(spark, a=["v", "same", "same"]), warehouse, "id", "")
    second_batch = files(spark, a=["v\tid", "same", "same", "new\t1"])
    with stop_at("_targets"):
        load_documents(second_batch, warehouse, "id", "", replace=False)
    assert (
        load_documents(second_batch, warehouse, "id", "", replace=False).exit_status
        == 0
    )
    assert read_stored_documents(warehouse) == [("a", "", "same")] * 4 + [
        ("a", "1", "new")
    ]


@pytest.fixture
def faulty_folder(tmp_path):
    """Create a drop folder with a valid, an empty, a truncated and a hidden file. The corruption is synthetic."""
    (tmp_path / "title.crew.tsv").write_text("tconst\tdirectors\twriters\ntt1\n\n")
    (tmp_path / "title.ratings.tsv").touch()
    compressed = gzip.compress(
        "\n".join(["tconst\tdirectors\twriters", *map(str, range(50_000))]).encode()
    )
    (tmp_path / "title.crew.cut.tsv.gz").write_bytes(compressed[: len(compressed) // 2])
    (tmp_path / "_notes.tsv").write_text("note\nx\n")
    return str(tmp_path)


INVALID_FILES = ["_notes.tsv", "title.crew.cut.tsv", "title.ratings.tsv"]


def test_previews_report_unreadable_files_without_materializing_lines(
    spark, faulty_folder, monkeypatch
):
    with pytest.warns(DataProblem, match=".*".join(INVALID_FILES)):
        queries.folder_cell_types(spark, faulty_folder)
    monkeypatch.delattr(text_files, "number_lines")
    with pytest.warns(DataProblem, match=".*".join(INVALID_FILES)):
        dry_run_df = queries.folder_dry_run(spark, faulty_folder)
    assert_rows(
        dry_run_df.drop("target"),
        [("title.crew.tsv", 2), *[(name, None) for name in INVALID_FILES]],
    )
    with pytest.warns(DataProblem):
        header_check_df = queries.folder_header_check(spark, faulty_folder).select(
            "file_name", "passed"
        )
    assert_rows(
        header_check_df,
        [("title.crew.tsv", True), *[(name, False) for name in INVALID_FILES[1:]]],
    )


def test_load_report_marks_unreadable_files_as_failed(spark, faulty_folder):
    with pytest.warns(DataProblem, match="0 rows and 3 files"):
        report_df = queries.folder_load_report(
            spark, faulty_folder, with_status=True
        ).drop("target")
    failed_rows = [(name, "failed", 1, 0, 0, 1) for name in INVALID_FILES]
    assert_rows(
        report_df,
        [*failed_rows, ("title.crew.tsv", "ok", 1, 1, 1, 0), (None, None, 4, 1, 1, 3)],
    )
    assert (
        column(
            queries.folder_dead_letters(spark, faulty_folder, pattern="_*"), "file_name"
        )
        == INVALID_FILES[:1]
    )


def test_errors_are_written_as_json_lines_and_truncated_in_log_output(
    spark, tmp_path, warehouse, caplog
):
    caplog.set_level(logging.INFO, "reelmart")
    (tmp_path / "wide.tsv").write_text("tconst\ngood\n" + "bad\textra\n" * 13)
    (tmp_path / "empty.tsv").touch()
    with pytest.warns(DataProblem, match="13 rows and 1 files"):
        assert (
            queries.folder_to_documents(spark, str(tmp_path), warehouse.root).count()
            == 1
        )

    log_contents = [
        file.read_text()
        for file in Path(warehouse.log(STORE_NAME).path).glob("part-*/*.json")
    ]
    records = [json.loads(line) for text in log_contents for line in text.splitlines()]
    expected_error = {
        "file_name": "wide.tsv",
        "target": "movies-wide",
        "doc_id": "bad",
        "reason": "too_many_cells",
    }
    records.remove(
        {
            "file_name": "empty.tsv",
            "target": "movies-empty",
            "reason": "the file has no header",
        }
    )
    assert sorted(records, key=lambda record: record["line_no"]) == [
        {"line_no": n, **expected_error} for n in range(3, 16)
    ]
    assert caplog.text.count("refused: too_many_cells") == 10
    assert "3 more refused rows" in caplog.text and "empty.tsv failed" in caplog.text


def test_key_column_overrides_id_column(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("tconst\tregion\ntt1\tÜ\n", "utf-8")
    messages_df = queries.folder_to_messages(
        spark, str(tmp_path), topic=str(tmp_path / "topic"), key_column="region"
    )
    assert column(messages_df, "message_key") == ["Ü"]
    record = spark.read.parquet(str(tmp_path / "topic")).first()
    assert (record.key, record.value) == (
        "Ü".encode(),
        '{"tconst":"tt1","region":"Ü"}'.encode(),
    )


def test_header_check_warns_on_failure(spark, odd_inputs):
    with pytest.warns(DataProblem, match="1 files"):
        queries.folder_header_check(spark, odd_inputs)


def test_empty_folder_raises_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInputError):
        queries.folder_dry_run(spark, str(tmp_path))


def test_large_cells_load_without_truncation(spark, warehouse):
    cells = [
        "[" * 5000 + "]" * 4999,
        " " * 150_000 + "x" + " " * 150_000 + "y",
        json.dumps(["ü" * 150_000]),
    ]
    load_documents(files(spark, a=["v", *cells]), warehouse)
    documents_df = warehouse.index(STORE_NAME).read().select("line_no", "document")
    assert with_canonical_json(documents_df) == [
        (n, document({"v": cell})) for n, cell in enumerate(cells, start=2)
    ]


def test_infers_json_type_regardless_of_size(spark):
    valid_json = [
        "[" * 5000 + "]" * 5000,
        f"[{'9' * 1200}]",
        json.dumps({"k" * 60_000: 1}),
    ]
    malformed_json = ['["a\\x", "b"]', '["a" "b"]', '{"a"}', '["a\\"]']
    profile_df = profile_cell_types(files(spark, a=["v", *valid_json, *malformed_json]))
    assert_rows(profile_df.select("cell_type", "cells"), [("json", 3), ("text", 4)])
