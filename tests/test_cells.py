from datetime import date

import pytest

from reelmart.functions import cells
from reelmart.session import create_small_dataframe

INVALID_NUMBERS = [
    None,
    "",
    " ",
    "\\N",
    "abc",
    "5d",
    "6,5",
    "NaN",
    "inf",
    "1_0",
    "0x1",
    "٣",
    "1 2",
    ".",
]

CASES = {
    cells.text: {"\\N": None, None: None, "": "", " \\N": " \\N", ' "a ': ' "a '},
    cells.filled_text: {
        "\\N": None,
        " \\N ": "\\N",
        " \t\n": None,
        "\xa0a  b\x85": "a  b",
        "\x1fa": "\x1fa",
    },
    cells.identifier: {"": None, "\\N": None, " ": " ", " tt1": " tt1"},
    cells.whole_number: {
        **dict.fromkeys(
            [*INVALID_NUMBERS, "-5", "+7", "1994.0", "1e3", "2147483648", "9" * 30]
        ),
        **{" 42\n": 42, "007": 7, "0": 0, "0" * 30 + "1": 1, "2147483647": 2147483647},
    },
    cells.positive_number: {"0": None, " 000 ": None, "010": 10, "-1": None},
    cells.finite_number: {
        **dict.fromkeys([*INVALID_NUMBERS, "1e999", "-1e999", "1e", "e1"]),
        **{".5": 0.5, "+8.": 8.0, "7e0": 7.0, "\xa0-2.5E+1": -25.0},
    },
    cells.score_out_of_ten: {
        "0": 0.0,
        "10": 10.0,
        " 8.1 ": 8.1,
        "10.01": None,
        "-0.1": None,
        "NaN": None,
    },
    cells.integer_flag: {
        "0": False,
        " -00 ": False,
        "+2": True,
        "9" * 30: True,
        "": None,
        "1.0": None,
    },
    cells.bit_flag: {"0": False, " 1 ": True, "01": None, "2": None, "true": None},
    cells.yes_flag: {
        "Yes": True,
        " y ": True,
        "TRUE": True,
        "1": True,
        "yes!": False,
        "": False,
        None: False,
    },
    cells.calendar_date: {
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-00-10",
                "0000-01-01",
                "24-01-05",
                "2024-01",
                "2024-01-05 10:00",
            ]
        ),
        **{
            "2024-2-29": date(2024, 2, 29),
            " 0001-01-01 ": date(1, 1, 1),
            "1582-10-10": date(1582, 10, 10),
        },
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("rule", list(CASES), ids=lambda rule: rule.__name__)
def test_parsing_rule_returns_expected_values(spark, settings, rule, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    input_df = create_small_dataframe(
        spark, [(cell,) for cell in CASES[rule]], "cell STRING"
    ).repartition(1)
    assert dict(input_df.selectExpr("cell", rule("cell")).collect()) == CASES[rule]


def test_trimming_and_regex_match_same_whitespace_characters(spark):
    characters = [chr(code) for code in range(1, 0x3100)]
    padded_df = create_small_dataframe(
        spark, [(c, f"{c}7{c}") for c in characters], "character STRING, cell STRING"
    )
    trim_matches_df = padded_df.filter(f"{cells.strip_whitespace('cell')} = '7'")
    regex_matches_df = padded_df.filter(f"{cells.whole_number('cell')} = 7")
    for matches_df in (trim_matches_df, regex_matches_df):
        assert sorted(row.character for row in matches_df.collect()) == sorted(
            cells.WHITESPACE
        )
