"""Tests for the shuffle volume of warehouse steps, measured on a synthetic catalogue."""

from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from reelmart.definitions import get_sql_definition
from reelmart.exports.documents import build_mart_documents
from reelmart.marts import episodes
from reelmart.marts.catalog import MARTS
from reelmart.marts.queries import mart_episode_credits
from reelmart.operators.joins import lookup
from reelmart.plans.tables import open_tables
from reelmart.quality.audits import audit_primary_key
from reelmart.reports import queries as reports
from reelmart.reports.dashboard import STARTER_SEARCHES
from reelmart.sources.inputs import Inputs
from reelmart.sources.layouts import LAYOUTS
from reelmart.staging.loads import load_input
from reelmart.staging.rules import DUMPS
from reelmart.storage.scratch import materialize
from tests.support import assert_matches_sql, assert_rows

NUM_TITLES = 2000
NUM_CREDITS = 5 * NUM_TITLES


class Shuffle(NamedTuple):
    columns: set[str]
    partitioning: str
    rows: int
    size: int


def collect_shuffle_metrics(df: DataFrame) -> list[Shuffle]:
    """Execute the DataFrame and return the metrics of each shuffle in its physical plan."""
    df.collect()
    shuffles = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if (node_name := node.nodeName()) == "Exchange":
            write_metrics = (
                node.metrics().apply(f"shuffle{unit}Written").value()
                for unit in ("Records", "Bytes")
            )
            shuffles.append(
                Shuffle(
                    set(node.schema().fieldNames()),
                    node.outputPartitioning().toString(),
                    *write_metrics,
                )
            )
        if node_name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node_name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            children = node.children()
            stack.extend(children.apply(index) for index in range(children.size()))
    return shuffles


def count_shuffled_rows_with_column(column: str, shuffles: list[Shuffle]) -> int:
    return sum(shuffle.rows for shuffle in shuffles if column in shuffle.columns)


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def catalogue(spark, tmp_path_factory):
    """Write raw inputs where 10% of titles are episodes and 10% are movies, with 20 duplicate rows per table."""
    input_dir = tmp_path_factory.mktemp("catalogue")
    title_type_expr = "CASE WHEN n % 10 = 1 THEN 'movie' WHEN n % 100 = 2 THEN 'tvSeries' ELSE 'short' END"
    category_expr = "IF(n % 5 = 0, 'cinematographer', 'director')"
    dump_specs = {
        "basics": (
            NUM_TITLES,
            {"tconst": "n", "title_type": title_type_expr, "primary_title": "n"},
        ),
        "ratings": (
            NUM_TITLES,
            {"tconst": "n", "average_rating": "n % 7", "num_votes": "n"},
        ),
        "akas": (
            NUM_TITLES,
            {"title_id": "n", "ordering": "1", "title": "n", "region": "'US'"},
        ),
        "names": (50, {"nconst": "n", "primary_name": "n"}),
        "crew": (NUM_TITLES, {"tconst": "n", "directors": "n % 47"}),
        "episodes": (
            NUM_TITLES // 10,
            {
                "tconst": "n * 10",
                "parent_tconst": "n % 20 * 100 + 2",
                "season_number": "n % 3",
            },
        ),
        "principals": (
            NUM_CREDITS,
            {
                "tconst": "n DIV 5",
                "ordering": "n % 5",
                "nconst": "n % 49",
                "category": category_expr,
            },
        ),
    }
    for table, (num_rows, column_exprs) in dump_specs.items():
        lines_df = spark.range(num_rows + 20, numPartitions=2).selectExpr(
            "id AS line_no", f"id % {num_rows} AS n"
        )
        columns = [
            f"string({column_exprs.get(name, 'NULL')}) AS {name}"
            for name in LAYOUTS[table].cells
        ]
        dump_df = lines_df.selectExpr(
            "line_no", "DATE '2020-01-06' AS dump_date", *columns
        )
        pq.write_table(dump_df.toArrow(), input_dir / f"raw_{table}.parquet")
    return str(input_dir)


@pytest.fixture(scope="module")
def stored(spark, catalogue):
    """Materialize the catalogue's staging tables so they are read as plain scans."""
    return {
        dump.table: materialize(dump.stage(Inputs(spark, catalogue).raw(dump.table)))
        for dump in DUMPS
    }


def build_mart_df(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    return MARTS[name].transform(*[tables[table] for table in MARTS[name].inputs])


def test_episode_marts_prefilter_unrelated_titles_before_shuffle(catalogue, stored):
    enriched_df = build_mart_df("mart_episode_enriched", stored)
    series_akas_df = build_mart_df(
        "mart_series_akas", stored | {"mart_episode_enriched": materialize(enriched_df)}
    )
    for name, df in {
        "mart_episode_enriched": enriched_df,
        "mart_series_akas": series_akas_df,
    }.items():
        assert (
            max(shuffle.rows for shuffle in collect_shuffle_metrics(df))
            < NUM_TITLES / 5
        )
        assert_matches_sql(df, catalogue, get_sql_definition(name))


def test_single_duplicate_id_does_not_shuffle_all_documents(spark):
    region_expr = (
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN '' ELSE string(id) END AS region"
    )
    df = spark.range(NUM_TITLES).selectExpr(
        "'tt1' AS episode_tconst", region_expr, "'en' AS language", "uuid() AS text"
    )
    documents_df = build_mart_documents(materialize(df), MARTS["mart_series_akas"])
    assert (
        count_shuffled_rows_with_column("doc_id", collect_shuffle_metrics(documents_df))
        < 10
    )
    unique_id_rows = [(f"tt1::{n}::en", 1) for n in range(2, NUM_TITLES)]
    assert_rows(documents_df.drop("document"), [("tt1::na::en", 2), *unique_id_rows])


def test_stored_tables_are_compressed_with_zstandard(spark, warehouse):
    warehouse.index("things").replace(spark.range(10, numPartitions=1))
    [file] = warehouse.index("things").read().inputFiles()
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames saved during a test."""
    saved_dfs = []
    original_save = DataFrameWriter.save

    def capture_and_save(writer: DataFrameWriter, *args, **kwargs) -> None:
        saved_dfs.append(writer._df)
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", capture_and_save)
    return saved_dfs


def test_initial_load_shuffles_only_rows_with_duplicate_keys(
    spark, catalogue, warehouse, written
):
    load_result = load_input(Inputs(spark, catalogue), "principals", warehouse)
    assert (load_result.inserted, load_result.skipped) == (NUM_CREDITS, 20)
    assert (
        sum(
            count_shuffled_rows_with_column("nconst", collect_shuffle_metrics(df))
            for df in written
        )
        < 100
    )
    assert_matches_sql(warehouse["principals"], catalogue, "SELECT * FROM principals")


def test_primary_key_audit_shuffles_only_duplicate_candidates(spark):
    df = spark.range(NUM_TITLES).selectExpr(
        "IF(id < 3, NULL, string(greatest(id, 4))) AS a", "IF(id = 0, 1, NULL) AS b"
    )
    audit_df = audit_primary_key(materialize(df), "things", ["a", "b"])
    assert count_shuffled_rows_with_column("a", collect_shuffle_metrics(audit_df)) < 10
    assert_rows(audit_df, [("things", NUM_TITLES, 2, 3)])


def test_lookup_adds_little_shuffle_overhead_over_plain_join(spark):
    fact_df, dimension_df = (
        spark.range(NUM_CREDITS, numPartitions=2).selectExpr(f"'tt' || (id + {n}) AS k")
        for n in (1, 2)
    )
    joined_dfs = (
        lookup(fact_df, dimension_df, "k"),
        fact_df.join(dimension_df, "k", "left"),
    )
    lookup_bytes, plain_join_bytes = (
        max(shuffle.size for shuffle in collect_shuffle_metrics(df))
        for df in joined_dfs
    )
    assert lookup_bytes - plain_join_bytes < 5 * NUM_CREDITS


def test_movie_credits_prefilter_unrelated_credits_before_shuffle(catalogue, stored):
    movies_df = build_mart_df("mart_movie_credits", stored)
    assert (
        max(
            shuffle.rows
            for shuffle in collect_shuffle_metrics(movies_df)
            if "nconst" in shuffle.columns
        )
        < NUM_CREDITS / 5
    )
    assert_matches_sql(movies_df, catalogue, get_sql_definition("mart_movie_credits"))


def test_director_credits_prefilter_unrelated_crew_and_ratings_before_shuffle(
    catalogue, stored
):
    pairs_df = build_mart_df("mart_director_credits", stored)
    assert (
        max(shuffle.rows for shuffle in collect_shuffle_metrics(pairs_df))
        < NUM_TITLES / 5
    )
    assert_matches_sql(pairs_df, catalogue, get_sql_definition("mart_director_credits"))


def test_episode_credits_prefilter_unrelated_credits_before_shuffle(catalogue, stored):
    credits_df = build_mart_df("mart_episode_credits", stored)
    assert (
        max(shuffle.rows for shuffle in collect_shuffle_metrics(credits_df))
        < NUM_CREDITS / 5
    )
    assert_matches_sql(
        credits_df, catalogue, get_sql_definition("mart_episode_credits")
    )


def test_rollup_shuffles_small_series_once_and_splits_large_series(
    catalogue, stored, monkeypatch
):
    credits_df = materialize(build_mart_df("mart_episode_credits", stored))
    assert (
        count_shuffled_rows_with_column(
            "person_nconst",
            collect_shuffle_metrics(episodes.series_people_rollup(credits_df)),
        )
        == credits_df.count()
    )

    series_sizes = sorted(
        row["count"] for row in credits_df.groupBy("series_tconst").count().collect()
    )
    monkeypatch.setattr(episodes, "LARGE_SERIES_CREDITS", series_sizes[-1] - 1)
    rollup_df = episodes.series_people_rollup(credits_df)
    series_only_shuffles = [
        shuffle
        for shuffle in collect_shuffle_metrics(rollup_df)
        if "person_nconst" not in shuffle.partitioning
    ]
    assert (
        0
        < count_shuffled_rows_with_column("person_nconst", series_only_shuffles)
        == sum(size for size in series_sizes if size < series_sizes[-1])
    )
    assert_matches_sql(
        rollup_df, catalogue, get_sql_definition("mart_series_people_rollup")
    )


def test_search_over_raw_inputs_stages_credits_without_full_shuffle(spark, catalogue):
    [search] = [search for search in STARTER_SEARCHES if search.name == "credit_mix"]
    result_df = search.run(open_tables(spark, catalogue))
    assert (
        count_shuffled_rows_with_column("ordering", collect_shuffle_metrics(result_df))
        < 100
    )
    assert_matches_sql(
        result_df, catalogue, f"SELECT {', '.join(search.fields)} FROM {search.mart}"
    )


def test_credit_coverage_shuffles_fewer_person_rows_than_input_credits(
    spark, catalogue, written
):
    coverage_df = reports.tv_credit_coverage(spark, catalogue)
    shuffles = [
        shuffle
        for df in (*written, coverage_df)
        for shuffle in collect_shuffle_metrics(df)
    ]
    assert (
        count_shuffled_rows_with_column("nconst", shuffles)
        + count_shuffled_rows_with_column("person_nconst", shuffles)
        < NUM_CREDITS
    )
    assert_matches_sql(coverage_df, catalogue, get_sql_definition("tv_credit_coverage"))


def test_credit_coverage_does_not_shuffle_or_write_title_and_name_columns(
    spark, catalogue, written
):
    coverage_df = reports.tv_credit_coverage(spark, catalogue)
    shuffled_columns = {
        name
        for df in (*written, coverage_df)
        for shuffle in collect_shuffle_metrics(df)
        for name in shuffle.columns
    }
    saved_columns = {name for df in written for name in df.columns}
    assert "person_nconst" in shuffled_columns & saved_columns
    assert not {"series_title", "person_name"} & (shuffled_columns | saved_columns)
    assert_matches_sql(coverage_df, catalogue, get_sql_definition("tv_credit_coverage"))


def test_materialized_table_is_compressed_with_zstandard(spark, catalogue):
    tables = open_tables(spark, catalogue)
    tables.keep("names")
    file_metadata = [pq.read_metadata(file) for file in tables["names"].inputFiles()]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}


def test_credit_mart_build_shuffles_less_than_half_of_input_credits(
    spark, catalogue, written
):
    credits_df = mart_episode_credits(spark, catalogue)
    assert (
        sum(
            count_shuffled_rows_with_column("characters", collect_shuffle_metrics(df))
            for df in written
        )
        < NUM_CREDITS / 2
    )
    assert_matches_sql(
        credits_df, catalogue, get_sql_definition("mart_episode_credits")
    )


def test_credit_deduplication_shuffles_only_duplicate_candidates(catalogue, stored):
    credits_df = build_mart_df("mart_episode_credits", stored)
    shuffled_count = sum(
        shuffle.rows
        for shuffle in collect_shuffle_metrics(credits_df)
        if "credit_type" in shuffle.partitioning
    )
    assert 0 < shuffled_count < credits_df.count() / 10
    assert_matches_sql(
        credits_df, catalogue, get_sql_definition("mart_episode_credits")
    )


def test_unrelated_raw_crew_rows_are_filtered_before_staging(spark, catalogue, stored):
    credits_df = build_mart_df(
        "mart_episode_credits", stored | {"crew": open_tables(spark, catalogue)["crew"]}
    )
    assert (
        max(
            shuffle.rows
            for shuffle in collect_shuffle_metrics(credits_df)
            if "(tconst" in shuffle.partitioning
        )
        < NUM_TITLES / 5
    )
    assert_matches_sql(
        credits_df, catalogue, get_sql_definition("mart_episode_credits")
    )


def test_people_impact_computes_credits_once(spark, catalogue):
    impact_df = reports.people_impact(spark, catalogue)
    assert not any("raw_principals" in file for file in impact_df.inputFiles())
    assert_matches_sql(impact_df, catalogue, get_sql_definition("people_impact"))


@pytest.mark.parametrize(
    "report", [reports.top_series_people, reports.recurring_people]
)
def test_series_people_reports_compute_credits_once(spark, catalogue, report):
    result_df = report(spark, catalogue)
    assert not any("raw_principals" in file for file in result_df.inputFiles())
    assert_matches_sql(result_df, catalogue, get_sql_definition(report.__name__))
