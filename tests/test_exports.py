import csv
import json
from datetime import date, datetime
from pathlib import Path

import pytest

from reelmart.definitions import get_sql_definition
from reelmart.errors import ExportError
from reelmart.exports.documents import export_mart
from reelmart.exports.messages import Topic
from reelmart.exports.queries import export_mart_documents
from reelmart.marts.catalog import MARTS, REFRESHED_AT
from reelmart.reports.queries import film_year_entries
from tests.support import assert_matches_sql, column, get_fixture_dir

TITLES_MART = MARTS["mart_titles_enriched"]


def test_document_ids_match_reference_sql_on_fixture_tables(spark):
    fixture_dir = get_fixture_dir("sf0.01")
    ids_df = export_mart_documents(spark, fixture_dir).drop("document")
    assert_matches_sql(ids_df, fixture_dir, get_sql_definition("document_ids"))


def test_exported_documents_round_trip_to_mart_rows(spark, odd_inputs, odd_warehouse):
    exported_df = export_mart_documents(spark, odd_warehouse.root)
    assert_matches_sql(
        exported_df.drop("document"), odd_inputs, get_sql_definition("document_ids")
    )
    rows_by_mart = {
        name: [row.asDict() for row in odd_warehouse[name].collect()] for name in MARTS
    }
    for row in exported_df.collect():
        document = json.loads(row.document)
        dates = {
            name: date.fromisoformat(value)
            for name, value in document.items()
            if "_date" in name and value
        }
        refreshed_at = (
            datetime.fromisoformat(document[REFRESHED_AT])
            .astimezone()
            .replace(tzinfo=None)
        )
        assert (
            document | dates | {REFRESHED_AT: refreshed_at}
            in rows_by_mart[row.mart_name]
        )
        assert row.doc_id.startswith(str(document[MARTS[row.mart_name].key[0]]))


def test_export_replaces_index_unless_mart_is_empty(warehouse, odd_warehouse):
    titles_df = odd_warehouse[TITLES_MART.name]
    for predicate, expected_count in [
        ("true", titles_df.count()),
        ("tconst = 'tt1'", 1),
        ("false", 1),
    ]:
        warehouse.table(TITLES_MART.name).replace(titles_df.filter(predicate))
        assert export_mart(TITLES_MART, warehouse) == expected_count
    assert column(warehouse.index(TITLES_MART.name).read(), "doc_id") == ["tt1"]


def test_invalid_document_aborts_export(warehouse, odd_warehouse):
    warehouse.table(TITLES_MART.name).replace(odd_warehouse[TITLES_MART.name])
    with pytest.raises(ExportError):
        export_mart(TITLES_MART, warehouse, max_id_bytes=3)
    assert not warehouse.index(TITLES_MART.name).exists()


def test_bulk_files_pair_each_document_with_its_action(spark, odd_warehouse, tmp_path):
    exported_df = export_mart_documents(
        spark, odd_warehouse.root, bulk_files=str(tmp_path / "bulk"), index_prefix="x-"
    )
    lines = [
        line
        for file in (tmp_path / "bulk").glob("part-*")
        for line in file.read_bytes().splitlines()
    ]
    bulk_items = [
        (json.loads(action)["index"], document)
        for action, document in zip(lines[::2], lines[1::2], strict=True)
    ]
    assert sorted(
        (action["_index"], action["_id"], document.decode())
        for action, document in bulk_items
    ) == sorted(
        (f"x-{row.mart_name}", row.doc_id, row.document)
        for row in exported_df.collect()
    )


def test_csv_has_header_and_is_sorted_by_date_descending(
    spark, odd_warehouse, tmp_path
):
    output_dir = Path(tmp_path / "csv")
    entries = film_year_entries(
        spark, odd_warehouse.root, 1999, csv_folder=str(output_dir)
    ).collect()
    records = []
    for path in sorted(output_dir.glob("part-*")):
        with open(path, newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    entries.sort(
        key=lambda entry: (entry.activity_date or date.min, entry.diary_id),
        reverse=True,
    )
    assert [
        (int(record["diary_id"]), record["film_name"], record["tags"])
        for record in records
    ] == [
        (entry.diary_id, entry.film_name or "", entry.tags or "") for entry in entries
    ]


def test_parses_kafka_topic_url():
    topic = Topic.at("kafka://one.example:9092,two.example:9092/titles")
    assert (topic.sink, topic.options["topic"]) == ("kafka", "titles")
    assert (
        topic.options["kafka.bootstrap.servers"] == "one.example:9092,two.example:9092"
    )
    with pytest.raises(ValueError):
        Topic.at("kafka://one.example:9092")


def test_parses_producer_options_from_url_query_string():
    options = Topic.at(
        "kafka://one.example:9092/titles?acks=1&linger.ms=50&client.id=loader"
    ).options
    assert options == {
        "topic": "titles",
        "kafka.bootstrap.servers": "one.example:9092",
        "kafka.acks": "1",
        "kafka.linger.ms": "50",
        "kafka.client.id": "loader",
    }
