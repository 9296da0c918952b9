import gzip
import shutil
from functools import partial
from pathlib import Path

import pytest

from reelmart.definitions import get_sql_definition
from reelmart.errors import DataProblem, WriterConflictError, PipelineError
from reelmart.marts.build import refresh_mart
from reelmart.marts.catalog import MARTS, REFRESHED_AT
from reelmart.plans.queries import refresh_stale_marts
from reelmart.sources.inputs import Inputs
from reelmart.sources.layouts import LAYOUTS
from reelmart.staging.loads import load_dump
from reelmart.staging.rules import BASICS, DUMPS, RATINGS
from reelmart.storage.table import Table
from reelmart.storage.warehouse import Warehouse
from reelmart.streaming import jobs, queries, upkeep
from reelmart.streaming.backfill import await_all, in_arrival_order
from reelmart.streaming.landing import LandingZone
from tests.plain_python import document, read_folder_rows, parse_id, with_canonical_json
from tests.support import (
    assert_matches_sql,
    assert_rows,
    column,
    raw,
    select,
    build_staging_df,
)


@pytest.fixture
def landing(warehouse, tmp_path):
    return LandingZone(str(tmp_path / "landing"), warehouse)


def append_to_landing(landing: LandingZone, table: str, df) -> None:
    df.write.mode("append").parquet(landing.path(table))


def read_raw_documents(input_dir: str, table: str) -> list[tuple]:
    """Return a (line number, ID, date, document) tuple for each raw row, in line order."""
    rows = select(input_dir, f"SELECT * FROM raw_{table} ORDER BY line_no")
    return [
        (
            line_no,
            parse_id(values[0]),
            date,
            document(dict(zip(LAYOUTS[table].header, values, strict=True))),
        )
        for line_no, date, *values in rows
    ]


def test_each_row_produces_one_message(spark, any_inputs):
    expected = [
        (line_no, key, value)
        for line_no, key, _, value in read_raw_documents(any_inputs, "akas")
    ]
    assert with_canonical_json(queries.stream_messages(spark, any_inputs)) == expected


def test_document_upserts_keep_latest_row_per_id(spark, any_inputs):
    latest_by_id = {
        row[1] or row[0]: row for row in read_raw_documents(any_inputs, "ratings")
    }
    assert with_canonical_json(
        queries.stream_document_upserts(spark, any_inputs)
    ) == sorted(latest_by_id.values())


@pytest.mark.parametrize(
    ("name", "tables", "last_written"),
    [
        ("stream_load_principals", ["principals"], "tables/principals"),
        ("stream_titles_enriched", ["basics", "ratings"], "tables/ratings"),
        (
            "stream_titles_enriched",
            ["basics", "ratings"],
            "tables/mart_titles_enriched",
        ),
        ("stream_diary_rollup", ["diary"], "tables/mart_diary_rollup"),
        ("stream_movie_matches", ["diary"], "tables/mart_movie_matches"),
    ],
)
def test_batch_replay_after_failure_is_idempotent(
    spark, odd_inputs, landing, monkeypatch, name, tables, last_written
):
    options = {"catalogue": odd_inputs} if name == "stream_movie_matches" else {}
    run_stream = partial(
        getattr(queries, name), spark, landing.folder, landing.warehouse.root, **options
    )
    batches = {
        table: in_arrival_order(Inputs(spark, odd_inputs).raw(table), 3)
        for table in tables
    }
    original_commit = Table._commit

    def commit_then_fail(table: Table, *args) -> None:
        original_commit(table, *args)
        if table.path.endswith(last_written):
            raise PipelineError("stopped on purpose")

    for batch_index in range(3):
        for table in tables:
            append_to_landing(landing, table, batches[table][batch_index])
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="stopped on purpose"
            ):
                patch.setattr(Table, "_commit", commit_then_fail)
                run_stream()
        else:
            run_stream()

    assert_matches_sql(run_stream(), odd_inputs, get_sql_definition(name))
    if tables == ["diary"]:
        quarantined_df = (
            landing.warehouse.quarantine(last_written.removeprefix("tables/"))
            .read()
            .select("line_no")
        )
        assert_matches_sql(
            quarantined_df,
            odd_inputs,
            "SELECT line_no FROM raw_diary EXCEPT SELECT diary_id FROM diary",
        )


def test_titles_and_ratings_join_in_either_arrival_order(spark, landing):
    def ingest_and_read_mart(table: str, *rows: tuple):
        append_to_landing(landing, table, raw(spark, table, *rows))
        await_all(jobs.follow_titles(landing))
        return landing.warehouse["mart_titles_enriched"].select(
            "tconst", "rating_bucket"
        )

    append_to_landing(landing, "basics", raw(spark, "basics"))
    assert_rows(ingest_and_read_mart("ratings", ("early", "9"), ("never", "9")), [])
    assert_rows(
        ingest_and_read_mart("basics", ("early",), ("late",)),
        [("early", "excellent"), ("late", "unrated")],
    )
    assert_rows(
        ingest_and_read_mart("ratings", ("late", "2"), ("early", "2")),
        [("early", "excellent"), ("late", "poor")],
    )


def test_running_stream_processes_new_files(spark, warehouse, tmp_path):
    landing = LandingZone(
        str(tmp_path / "landing"),
        warehouse,
        interval="100 milliseconds",
        files_per_batch=1,
    )
    append_to_landing(
        landing, "diary", raw(spark, "diary", ("2024-01-01", "A")).coalesce(1)
    )
    active_queries = jobs.follow_diary_rollup(landing)
    try:
        active_queries[0].processAllAvailable()
        append_to_landing(
            landing,
            "diary",
            raw(spark, "diary", ("1999-01-01", "A"), ("", "B"), first_line=2).coalesce(
                1
            ),
        )
        active_queries[0].processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()
    rollup_df = warehouse["mart_diary_rollup"].select(
        "metric_key", "films_logged", "unique_titles"
    )
    assert_rows(rollup_df, [("all", 3, 2), ("2024-01", 1, 1), ("1999-01", 1, 1)])
    assert (
        "RocksDBStateStoreProvider"
        in Path(warehouse.path("streams", "mart_diary_rollup"), "offsets/0").read_text()
    )
    with pytest.raises(WriterConflictError, match="kept by stream mart_diary_rollup"):
        refresh_mart(MARTS["mart_diary_rollup"], warehouse)


def test_backfill_resumes_after_failure_without_duplicates(
    spark, odd_inputs, warehouse, stop_at, tmp_path
):
    with stop_at("tables/mart_movie_matches", after=1):
        queries.stream_movie_matches(spark, odd_inputs, warehouse.root)
    for _ in range(2):
        matches_df = queries.stream_movie_matches(spark, odd_inputs, warehouse.root)
        assert_matches_sql(
            matches_df, odd_inputs, get_sql_definition("mart_movie_matches")
        )

    root_without_checkpoint = shutil.copytree(
        warehouse.root, tmp_path / "copy", ignore=shutil.ignore_patterns("streams")
    )
    with pytest.raises(Exception, match="kept by stream mart_movie_matches"):
        queries.stream_movie_matches(spark, odd_inputs, str(root_without_checkpoint))


@pytest.mark.parametrize("name", ["diary_rollup", "movie_matches"])
def test_stream_rejects_batch_built_diary_mart(
    spark, odd_inputs, odd_warehouse, tmp_path, name
):
    batch_warehouse = Warehouse(
        spark, shutil.copytree(odd_warehouse.root, tmp_path / "copy")
    )
    with pytest.raises(WriterConflictError, match="kept by batch builds"):
        getattr(queries, f"stream_{name}")(spark, odd_inputs, batch_warehouse.root)
    assert not any(column(refresh_stale_marts(spark, batch_warehouse.root), "rebuilt"))
    assert_matches_sql(
        batch_warehouse[f"mart_{name}"].drop(REFRESHED_AT),
        odd_inputs,
        get_sql_definition(f"mart_{name}"),
    )


def test_titles_mart_supports_alternating_batch_and_streaming_writes(
    spark, landing, warehouse
):
    mart = MARTS["mart_titles_enriched"]
    expected = ["built"]
    load_dump(raw(spark, "basics", ("built",)), BASICS, warehouse)
    load_dump(raw(spark, "ratings", ("built", "9")), RATINGS, warehouse)
    refresh_mart(mart, warehouse)
    append_to_landing(landing, "ratings", raw(spark, "ratings"))
    for batch_tconsts, streamed_tconst in [([], "first"), (["loaded"], "second")]:
        for tconst in batch_tconsts:
            load_dump(raw(spark, "basics", (tconst,)), BASICS, warehouse)
        append_to_landing(landing, "basics", raw(spark, "basics", (streamed_tconst,)))
        await_all(jobs.follow_titles(landing))
        expected += [*batch_tconsts, streamed_tconst]
        assert sorted(
            column(warehouse[mart.name], "tconst")
        ) == expected and not refresh_mart(mart, warehouse)


def test_compaction_limits_part_count_and_keeps_last_batch_idempotent(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(upkeep, "MAX_BATCH_PARTS", 3)
    batches = [
        [(f"old{n}",) for n in range(50)],
        *([(f"tt{n}",), ("old0",), (None,)] for n in range(5)),
    ]
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            jobs.load_batch(
                raw(spark, "ratings", *rows),
                warehouse,
                upkeep.batch_label("a", "b", batch_id),
                RATINGS,
            )
    assert [part.rows for part in warehouse.table("ratings").version().parts] == [
        50,
        4,
        1,
    ]
    assert len(warehouse.quarantine("ratings").version().parts) <= 3
    assert (
        warehouse["ratings"].distinct().count(),
        warehouse.quarantine("ratings").read().count(),
    ) == (55, 5)


def test_archived_files_are_routed_to_matching_tables(spark, any_inputs):
    loaded_df = queries.stream_dump_files(spark, any_inputs)
    source_rows = list(read_folder_rows(any_inputs))
    for layout in (dump.layout for dump in DUMPS):
        table_rows = [
            row.cells
            for row in source_rows
            if row.file_name.startswith(f"{layout.file_stem}.")
        ]
        row_values = [
            [row[name] for name in layout.header]
            for row in table_rows
            if set(layout.header) <= set(row)
        ]
        expected_df = build_staging_df(spark, layout.table, *row_values)
        assert_rows(
            loaded_df.filter(loaded_df.table_name == layout.table).select(
                expected_df.columns
            ),
            expected_df.collect(),
        )


@pytest.mark.parametrize(
    "job", [queries.stream_load_principals, queries.stream_dump_files]
)
def test_new_files_are_loaded_exactly_once_across_replay(
    spark, warehouse, tmp_path, stop_at, job, caplog
):
    input_dir = tmp_path / "drop"
    header = "\t".join(LAYOUTS["principals"].header)
    input_dir.mkdir()
    run_stream = partial(job, spark, str(input_dir), warehouse.root)
    (input_dir / "title.principals.z 100%.tsv").write_text(
        f"{header}\ntt1\t1\tfirst\ntt1\t01\trepeat\n"
    )
    (input_dir / "notes.txt").write_text("not a dump")
    assert column(run_stream(), "nconst") == ["first"]

    (input_dir / "title.principals.a.tsv.gz").write_bytes(
        gzip.compress(f"{header}\ntt1\t1\tlate\ntt1\t2\tnew".encode())
    )
    (input_dir / "title.principals.narrow.tsv").write_text("tconst\tordering\ntt9\t1\n")
    (input_dir / "title.principals.empty.tsv").touch()
    with stop_at("logs/refused_files"):
        run_stream()
    with pytest.warns(DataProblem, match="2 files were refused"):
        assert sorted(column(run_stream(), "nconst")) == ["first", "new"]
    assert (
        "narrow.tsv is refused: its header lacks category" in caplog.text
        and "empty.tsv is refused" in caplog.text
    )
    assert warehouse.state_of(["principals", "basics"]) == "principals v2, basics v0"
