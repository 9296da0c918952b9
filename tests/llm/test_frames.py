import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelmart.llm import frames
from tests.llm.support import generate_words
from tests.support import assert_rows

ROWS = [(i % 90, " ".join(generate_words(50, i % 90))) for i in range(100)] + [
    (None, None)
]


def write_documents(output_dir, files: int) -> None:
    table = pa.table(list(zip(*ROWS, strict=True)), ["doc_id", "text"])
    (output_dir / "documents.parquet").mkdir()
    for i in range(files):
        pq.write_table(table, output_dir / "documents.parquet" / f"{i}.parquet")


def test_single_row_group_is_split_across_cores_without_losing_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "MIN_TASK_BYTES", 1000)
    write_documents(tmp_path, files=1)
    docs_df = frames.read_table_parallel(spark, str(tmp_path), "documents")
    assert len(docs_df.inputFiles()) >= min(spark.sparkContext.defaultParallelism, 2)
    assert_rows(docs_df, ROWS)


@pytest.mark.parametrize("table", ["tiny", "many files", "many row groups"])
def test_small_or_splittable_tables_are_not_copied(spark, tmp_path, monkeypatch, table):
    if table != "tiny":
        monkeypatch.setattr(frames, "MIN_TASK_BYTES", 1000)
    if table == "many row groups":
        monkeypatch.setattr(frames, "_ROW_GROUP_BYTES", 1000)
    write_documents(
        tmp_path,
        files=spark.sparkContext.defaultParallelism if table == "many files" else 1,
    )
    docs_df = frames.read_table_parallel(spark, str(tmp_path), "documents")
    assert all("documents.parquet" in path for path in docs_df.inputFiles())
