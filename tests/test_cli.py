import csv

import pytest

from reelmart.cli import JOBS, build_parser, main


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([name, "--help"])
    assert exc_info.value.code == 0 and "--output" in capsys.readouterr().out


def test_passes_options_to_job_and_writes_csv(odd_warehouse, tmp_path):
    output_dir = tmp_path / "months"
    assert (
        main(
            [
                "diary_monthly",
                odd_warehouse.root,
                "--year",
                "",
                "--limit",
                "2",
                "--output",
                str(output_dir),
            ]
        )
        == 0
    )
    lines = [
        line
        for file in output_dir.glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert [record["watched_month"] for record in csv.DictReader(lines)] == [
        "2025-01",
        "2024-12",
    ]


def test_results_are_printed(odd_warehouse, capsys):
    assert (
        main(
            [
                "recommend_movies",
                odd_warehouse.root,
                "--buckets",
                "unrated",
                "--min-votes",
                "0",
            ]
        )
        == 0
    )
    assert "unrated" in capsys.readouterr().out


def test_exit_statuses(odd_inputs, odd_warehouse, tmp_path):
    assert (
        main(["validate_row_thresholds", odd_warehouse.root, "--minimums", "basics=1"])
        == 0
    )
    assert (
        main(
            [
                "validate_row_thresholds",
                odd_warehouse.root,
                "--minimums",
                "basics=99999",
            ]
        )
        == 2
    )
    assert main(["folder_load_report", odd_inputs]) == 2
    assert main(["load_basics", str(tmp_path)]) == 1
    assert main(["load_basics", odd_inputs, "--strict"]) == 1
    assert main(["diary_monthly", odd_warehouse.root, "--limit", "0"]) == 1
