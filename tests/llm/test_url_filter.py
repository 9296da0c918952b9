import random

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm import queries
from reelmart.llm.digest_array import DigestArray, write_digest_array
from reelmart.llm.url_filter import RuleIndex, apply_url_rules, write_rule_index
from reelmart.session import create_small_dataframe
from tests.llm.support import (
    assert_matches_reference_sql,
    get_executed_plan,
    write_with_edge_cases,
)
from tests.support import assert_rows

RULES_SCHEMA = "verdict STRING, host STRING, path STRING"


@pytest.fixture(
    params=[1 << 30, 10], ids=["copied to executors", "probed by a shuffle"]
)
def max_bytes(request):
    return request.param


def indexed(spark, index_dir, rules, max_bytes, **options) -> RuleIndex:
    write_rule_index(
        create_small_dataframe(spark, rules, RULES_SCHEMA), str(index_dir), **options
    )
    return RuleIndex.load(spark, str(index_dir), max_bytes)


def test_url_verdicts_match_reference_sql(spark, tmp_path):
    hosts = "com,Example.COM,www.example.com,a.www.example.com,notexample.com,É.net,x.net:80,,.net".split(
        ","
    )
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/es/é?x",
        "?/en/",
        "#/en/",
        "/fr/\n",
        "/en/" + "x" * 100_000,
    ]
    edge_case_urls = [f"http://{host}{path}" for host in hosts for path in paths]
    edge_case_urls += [
        None,
        "",
        "example.com/en/",
        "a/b?to=x://y.net/es/",
        "a://b://c.com/",
        "x://" + "a." * 50_000 + "com/",
    ]
    write_with_edge_cases(tmp_path, "pages", "url", edge_case_urls)
    assert "Exchange" not in get_executed_plan(
        assert_matches_reference_sql(queries.url_verdicts, spark, tmp_path, "pages")
    )


def test_sharded_index_matches_brute_force_search(spark, tmp_path, max_bytes):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4))
        return ".".join(labels), "/" + "".join(rng.choices("xé/", k=rng.randrange(5)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(200)
    ]
    urls = [generate_host_and_path() for _ in range(500)]
    expected = []
    for host, path in urls:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
            default=None,
        )
        expected.append(
            (
                host,
                path,
                best_rule and best_rule[1] + best_rule[2],
                best_rule[0] if best_rule else "review",
            )
        )
    index = indexed(
        spark, tmp_path / "with space", rules, max_bytes, rules_per_shard=50
    )
    pages_df = create_small_dataframe(
        spark, [(f"https://{host}{path}",) for host, path in urls], "url STRING"
    )
    assert len(index.shards) == 4
    distributed_files = " ".join(spark.sparkContext.listFiles)
    assert all(
        (path.rpartition("/")[2] in distributed_files) == (max_bytes > 10)
        for *_, path in index.shards
    )
    assert_rows(
        apply_url_rules(pages_df, index, default="review").drop("url"), expected
    )


def test_lookup_resolves_digest_collisions(tmp_path):
    with (tmp_path / "array").open("wb") as file:
        write_digest_array(
            file,
            pa.table(
                {
                    "digest": [-5, 7, 7, 7],
                    "key": ["a", "b", "c", "d"],
                    "value": [0, 1, 2, 3],
                }
            ),
        )
    keys = pa.array([b"d", b"b", b"other", b"a", b"a"], pa.large_binary())
    assert DigestArray(str(tmp_path / "array")).find(
        np.array([7, 7, 7, -5, 9]), keys
    ).tolist() == [3, 1, -1, 0, -1]


def test_apply_url_rules_edge_cases(spark, tmp_path, max_bytes):
    rules = [
        ("block", "A.org", None),
        ("allow", "a.org", "ok"),
        (None, "b.org", "/"),
        ("block", None, "/"),
    ]
    index = indexed(spark, tmp_path / "some", rules, max_bytes)
    empty_index = indexed(spark, tmp_path / "none", [], max_bytes)
    urls = [None, "x://a.org/", "x://a.org/", "x://a.org/ok", "x://b.org/"]
    pages_df = create_small_dataframe(
        spark,
        [(url, 1, 2, "mine") for url in urls],
        "url STRING, host INT, rule INT, key STRING",
    )
    blocked_row = ("a.org", "block", "mine")
    unmatched_row = (None, "allow", "mine")
    expected = [
        unmatched_row,
        blocked_row,
        blocked_row,
        ("a.org/ok", "allow", "mine"),
        unmatched_row,
    ]
    assert_rows(
        apply_url_rules(pages_df, index).select("rule", "verdict", "key"), expected
    )
    assert_rows(
        apply_url_rules(pages_df, empty_index).select("rule", "verdict", "key"),
        [unmatched_row] * 5,
    )
    assert apply_url_rules(pages_df.limit(0), index).collect() == []
