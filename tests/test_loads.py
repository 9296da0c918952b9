import pytest

from reelmart.definitions import get_sql_definition
from reelmart.errors import DataProblem, PipelineError, RejectedRowsError
from reelmart.quality.profiles import report_profile
from reelmart.sources.inputs import Inputs
from reelmart.staging.history import RATING_HISTORY, extend_rating_history
from reelmart.staging.loads import Load, load_diary_export, load_dump
from reelmart.staging.queries import load_deliveries_in_turn
from reelmart.staging.rules import BASICS, PRINCIPALS, RATINGS
from reelmart.storage.table import Table
from tests.support import assert_matches_sql, assert_rows, column, raw


def test_load_does_not_update_existing_rows(spark, warehouse):
    load_dump(
        raw(spark, "ratings", ("tt1", "NaN", "5"), ("tt1", "9", "6")),
        RATINGS,
        warehouse,
    )
    batch_df = raw(
        spark,
        "ratings",
        ("tt1", "7", "7"),
        ("tt2", "8", "8"),
        ("tt2", "1", "1"),
        ("\\N", "2", "2"),
    )
    result = load_dump(batch_df, RATINGS, warehouse)
    assert (result, result.skipped) == (
        Load(rows_read=4, rejected=1, inserted=1, stored_rows=2),
        2,
    )
    assert load_dump(batch_df, RATINGS, warehouse).inserted == 0
    assert_rows(warehouse["ratings"], [("tt1", None, 5), ("tt2", 8.0, 8)])


def test_rejected_rows_are_quarantined_before_deduplication(spark, warehouse):
    raw_df = raw(
        spark,
        "basics",
        ("tt1", "movie", "A", "A", "no"),
        ("tt1", "short", "B", "B", "2"),
        (None,),
    )
    load_dump(raw_df, BASICS, warehouse)
    assert_rows(warehouse["basics"].select("title_type", "is_adult"), [("short", True)])
    quarantined_df = (
        warehouse.quarantine("basics").read().select("line_no", "reason", "is_adult")
    )
    assert_rows(
        quarantined_df, [(1, "unreadable_is_adult", "no"), (3, "missing_tconst", None)]
    )


def test_strict_load_fails_on_rejected_rows_without_writing_table(spark, warehouse):
    with pytest.raises(RejectedRowsError):
        load_dump(
            raw(spark, "basics", ("tt1",), (None,)), BASICS, warehouse, strict=True
        )
    with pytest.raises(RejectedRowsError):
        load_diary_export(raw(spark, "diary", ("2024-02-30",)), warehouse, strict=True)
    assert "basics" not in warehouse and "diary" not in warehouse


def test_strict_load_skips_credits_with_missing_keys(spark, warehouse):
    raw_df = raw(
        spark,
        "principals",
        ("tt1", "x"),
        ("tt1", "01", "nm1", "cinematographer"),
        ("tt1", " 1 ", "nm2"),
    )
    assert load_dump(raw_df, PRINCIPALS, warehouse, strict=True).inserted == 1
    profile = report_profile("principals", warehouse)
    assert (
        profile["row_count"],
        profile["cinematographer_credits"],
        len(profile["sample"]),
    ) == (1, 1, 1)


def test_retry_after_interruption_does_not_lose_or_duplicate_rows(
    spark, warehouse, stop_at
):
    raw_df = raw(spark, "ratings", ("tt1", "7", "7"), (None, "1", "1"))
    with stop_at("tables/ratings"):
        load_dump(raw_df, RATINGS, warehouse, "monday")
    assert "ratings" not in warehouse
    assert load_dump(raw_df, RATINGS, warehouse, "monday") == Load(2, 1, 1, 1)
    assert warehouse.quarantine("ratings").read().count() == 1


def test_batch_loads_resume_after_interruption_and_are_idempotent(
    spark, odd_inputs, warehouse, stop_at
):
    with stop_at("tables/akas", after=1):
        load_deliveries_in_turn(spark, odd_inputs, warehouse.root)
    for _ in range(2):
        load_log_df = load_deliveries_in_turn(spark, odd_inputs, warehouse.root)
        assert_matches_sql(
            load_log_df, odd_inputs, get_sql_definition("load_deliveries_in_turn")
        )
    assert warehouse.table("akas").version().number == 3
    keys_df = warehouse["akas"].select("title_id", "ordering")
    assert_matches_sql(keys_df, odd_inputs, "SELECT title_id, ordering FROM akas")


def test_diary_ids_increment_across_loads_and_empty_export_is_noop(
    spark, warehouse, stop_at
):
    export_df = raw(
        spark,
        "diary",
        ("2024-01-01", "A"),
        ("bad", "B"),
        ("2024-01-01", "A"),
        first_line=40,
    )
    load_diary_export(export_df, warehouse, serial_ids=True)
    with stop_at("tables/diary"):
        load_diary_export(export_df, warehouse, serial_ids=True)
    assert_rows(warehouse["diary"].select("diary_id", "line_no"), [(1, 40), (2, 42)])

    load_diary_export(export_df, warehouse, serial_ids=True)
    load_diary_export(raw(spark, "diary"), warehouse, serial_ids=True)
    assert_rows(warehouse["diary"].select("diary_id", "line_no"), [(3, 40), (4, 42)])
    assert len(set(column(warehouse["diary"], "loaded_at"))) == 1


def test_concurrent_load_fails_on_commit_conflict_without_duplicating_keys(
    spark, warehouse, monkeypatch
):
    raw_df = raw(spark, "ratings", ("tt1", "7", "7"))
    original_publish = Table.publish

    def publish_after_concurrent_load(table: Table, *args, **kwargs):
        if table.path == warehouse.table("ratings").path:
            monkeypatch.undo()
            load_dump(raw_df, RATINGS, warehouse)
        return original_publish(table, *args, **kwargs)

    monkeypatch.setattr(Table, "publish", publish_after_concurrent_load)
    with pytest.raises(FileExistsError):
        load_dump(raw_df, RATINGS, warehouse)
    assert_rows(warehouse["ratings"], [("tt1", 7.0, 7)])


def test_small_batch_into_large_table_inserts_only_new_keys(spark, warehouse):
    load_dump(
        raw(spark, "principals", *[("tt1", str(n), "old") for n in range(400)]),
        PRINCIPALS,
        warehouse,
    )
    load_dump(
        raw(spark, "principals", ("tt1", "007", "new"), ("tt1", "400", "new")),
        PRINCIPALS,
        warehouse,
    )
    assert column(warehouse["principals"].filter("nconst = 'new'"), "ordering") == [400]


def test_fully_rejected_export_overwrites_diary_and_warns(spark, warehouse):
    load_diary_export(raw(spark, "diary", ("2024-01-01", "A")), warehouse)
    with pytest.warns(DataProblem, match="all 2 rows"):
        load_diary_export(
            raw(spark, "diary", ("01/02/2024", "A"), ("02/02/2024", "B")), warehouse
        )
    assert warehouse["diary"].count() == 0


def test_rating_history_loads_incrementally(spark, odd_inputs, warehouse):
    raw_ratings_df = Inputs(spark, odd_inputs).raw("ratings")
    for dump_date in (
        "2026-01-05",
        "2026-01-12",
        "2026-01-05",
        "2026-01-19",
        "2026-01-19",
    ):
        extend_rating_history(
            raw_ratings_df.filter(f"dump_date = '{dump_date}'"), warehouse
        )
    assert warehouse.table(RATING_HISTORY).version().number == 3
    assert_matches_sql(
        warehouse[RATING_HISTORY], odd_inputs, get_sql_definition("rating_history")
    )
    with pytest.raises(PipelineError, match="delivery of 2026-01-06"):
        extend_rating_history(
            raw_ratings_df.withColumn("dump_date", raw_ratings_df.dump_date + 1),
            warehouse,
        )
