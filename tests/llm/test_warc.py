import base64
import gzip
import hashlib
import json
import zipfile

import pyarrow as pa
import pytest

from reelmart.llm import queries
from reelmart.llm.shared_files import list_files, open_file
from reelmart.llm.warc_reader import (
    fetch_records,
    read_index,
    read_records,
    resolve_revisits,
)
from reelmart.llm.warc_writer import write_packages
from reelmart.llm.zip_directory import list_members
from reelmart.session import create_small_dataframe
from tests.llm.support import generate_words, write_with_edge_cases
from tests.support import assert_rows, column

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def make_resource_record(body: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(body), body)
    )


def test_archived_pages_include_digest_and_revisit_reference(spark, tmp_path):
    edge_case_html = [
        None,
        "",
        None,
        "é🙂",
        "é🙂",
        "\r\n\r\nWARC/1.1\r\n\r\n",
        " ".join(generate_words(300_000, 0)),
    ]
    expected, first_id_by_payload = [], {}
    for page in sorted(
        write_with_edge_cases(tmp_path, "pages", "html", edge_case_html),
        key=lambda page: page["page_id"],
    ):
        payload = (page["html"] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in first_id_by_payload else "response"
        expected.append(
            (
                page["page_id"],
                len(payload),
                digest,
                record_type,
                first_id_by_payload.get(payload),
            )
        )
        first_id_by_payload.setdefault(payload, page["page_id"])
    assert_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_package_round_trip_edge_cases(spark, tmp_path):
    rows = [
        (-2, "x://a", "same"),
        (-2, "x://a", "same"),
        (None, None, "same"),
        (3, "x://é\r\nPage-ID: 9", "same"),
    ]
    pages_df = create_small_dataframe(
        spark, [(*row, "mine") for row in rows], f"{PAGES_SCHEMA}, payload STRING"
    )
    records_df = read_records(write_packages(pages_df, str(tmp_path / "odd")))
    duplicate_rows = [(-2, "x://a", None, b"same")] * 2
    expected = [
        *duplicate_rows,
        (None, "about:blank", None, b"same"),
        (3, "x://%C3%A9%0D%0APage-ID:%209", -2, None),
    ]
    assert_rows(records_df.select("page_id", "url", "refers_to", "payload"), expected)
    assert (
        read_records(
            write_packages(pages_df.limit(0), str(tmp_path / "empty"))
        ).collect()
        == []
    )


def test_resolve_revisits_restores_payloads(spark, tmp_path):
    rows = [
        (page_id, None, "parked é" if page_id % 3 else f"page {page_id}")
        for page_id in range(30)
    ]
    rows += [(30, None, None), (31, None, ""), (31, None, ""), (None, None, "parked é")]
    records_df = read_records(
        write_packages(create_small_dataframe(spark, rows, PAGES_SCHEMA), str(tmp_path))
    )
    resolved_df = resolve_revisits(records_df)
    assert resolved_df.columns == records_df.columns
    assert_rows(
        resolved_df.selectExpr("page_id", "string(payload)"),
        [(page_id, html or "") for page_id, _, html in rows],
    )
    assert column(resolve_revisits(records_df.filter("page_id = 31")), "payload") == [
        None,
        None,
    ]
    assert resolve_revisits(records_df.limit(0)).collect() == []


def test_packages_support_rollover_range_reads_and_random_access(spark, tmp_path):
    rows = [
        (
            page_id,
            f"https://example.org/{page_id}",
            " ".join(generate_words(200, page_id)),
        )
        for page_id in range(40)
    ]
    packages_df = write_packages(
        create_small_dataframe(spark, rows, PAGES_SCHEMA).coalesce(1),
        str(tmp_path),
        package_bytes=20_000,
    )
    paths = column(packages_df, "path")
    for path in paths:
        with open_file(path) as file, zipfile.ZipFile(file) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == "sha256:"
                    + hashlib.sha256(package.read(resource["path"])).hexdigest()
                )

    duplicate_paths_df = create_small_dataframe(
        spark, [(path,) for path in [*paths, *paths, None]], "path STRING"
    )
    records_df = read_records(duplicate_paths_df, range_bytes=6000)
    assert records_df.rdd.getNumPartitions() > 2 * len(paths) > 2
    assert_rows(records_df.selectExpr("page_id", "url", "string(payload)"), rows)
    assert column(
        fetch_records(read_index(packages_df).filter("url LIKE '%/17'")), "payload"
    ) == [rows[17][2].encode()]


@pytest.mark.parametrize("zip64", [False, True])
@pytest.mark.parametrize("comment", [b"", b"PK\x05\x06" + bytes(30)])
def test_list_members_supports_zip_and_zip64(tmp_path, monkeypatch, zip64, comment):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {"a": b"", "dir/é": b"x" * 100, "c": b"PK\x05\x06"}
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        package.comment = comment
        for name, content in contents.items():
            package.writestr(name, content)
    assert (b"PK\x06\x06" in (tmp_path / "a.zip").read_bytes()) == zip64
    with pa.OSFile(str(tmp_path / "a.zip")) as file:
        assert {
            member.name: file.read_at(member.length, member.start)
            for member in list_members(file)
        } == contents


def test_reads_all_records_from_third_party_packages(spark, tmp_path):
    unindexed_record = gzip.compress(make_resource_record(b"unlisted"))
    indexed_record = gzip.compress(make_resource_record(b"listed"))
    index_entry = json.dumps(
        {
            "filename": "a.warc.gz",
            "offset": str(len(unindexed_record)),
            "length": str(len(indexed_record)),
        }
    )
    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as package:
        package.writestr("archive/a.warc.gz", unindexed_record + indexed_record)
        package.writestr("archive/b.warc", make_resource_record(b"plain"))
        package.writestr(
            "indexes/index.cdx.gz",
            gzip.compress(f"!meta 0 {{}}\nkey 2020 {index_entry}\n".encode()),
        )
    records_df = read_records(
        list_files(spark, str(tmp_path), "*.wacz"), range_bytes=10
    )
    assert sorted(column(records_df, "payload")) == [b"listed", b"plain", b"unlisted"]


@pytest.mark.parametrize(
    ("legend", "line"),
    [
        (
            "",
            "org,example)/ 20200101000000 http://example.org/ text/html 200 DIGEST - - {length} {offset} a.warc.gz",
        ),
        (" CDX g V S k a\n", "a.warc.gz {offset} {length} DIGEST http://example.org/"),
    ],
)
def test_space_delimited_cdx_indexes_support_random_access(
    spark, tmp_path, legend, line
):
    unindexed_record = gzip.compress(make_resource_record(b"unlisted"))
    indexed_record = gzip.compress(make_resource_record(b"listed"))
    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as package:
        package.writestr("archive/a.warc.gz", unindexed_record + indexed_record)
        package.writestr(
            "indexes/index.cdx",
            legend
            + line.format(offset=len(unindexed_record), length=len(indexed_record))
            + "\n\n",
        )
    index_df = read_index(list_files(spark, str(tmp_path), "*.wacz"))
    assert_rows(index_df.select("url", "digest"), [("http://example.org/", "DIGEST")])
    assert column(fetch_records(index_df), "payload") == [b"listed"]


@pytest.mark.parametrize(
    "fault", ["no end of central directory", "without ZIP compression", "is cut off"]
)
def test_corrupt_package_error_includes_file_name(spark, tmp_path, fault):
    # The corruption is synthetic.
    path = tmp_path / "damaged.wacz"
    with zipfile.ZipFile(
        path,
        "w",
        zipfile.ZIP_DEFLATED if "compression" in fault else zipfile.ZIP_STORED,
    ) as package:
        package.writestr(
            "archive/a.warc", make_resource_record(b"a long enough body")[:-10]
        )
    if "directory" in fault:
        path.write_bytes(path.read_bytes()[:-5])
    with pytest.raises(Exception, match=f"damaged.wacz: .*{fault}"):
        read_records(
            create_small_dataframe(spark, [(str(path),)], "path STRING")
        ).collect()
