import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import queries
from reelmart.llm.content_model import Forest
from reelmart.llm.html_extraction import (
    extract,
    extract_main_texts,
    default_model,
    train,
)
from reelmart.llm.html_tree import parse_html
from reelmart.llm.starter_pages import generate_synthetic_pages
from reelmart.session import create_small_dataframe
from tests.llm.support import get_executed_plan, read_fixture_rows
from tests.support import assert_rows, get_fixture_dir

# These pages, including their comments and adverts, are synthetic test data.
FIRST_PARAGRAPH = "The harbour reopened on Monday after a winter of repairs to the old stone wall, which storms had broken twice."
SECOND_PARAGRAPH = "Fishing crews said that the deeper basin lets them land their catch at any tide, and sell it hours earlier."
COMMENT_TEXT = "I grew up there and remember the old wall well, so it is good that somebody finally looked after it. "
ARTICLE_TEXT = f"Harbour reopens\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
BODY = f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</p>"
LINKS = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
COMMENTS = f"<div><b>Reader</b><p>{COMMENT_TEXT * 3}</p></div>" * 40
LAYOUTS = {
    "elements": f"""<header><h1>Daily Post</h1><p>News since 1901</p></header><nav>{LINKS}</nav><main><article><header>
        <h1>Harbour reopens</h1></header><p>{FIRST_PARAGRAPH}</p><aside>Buy boots now</aside><p>{SECOND_PARAGRAPH}</p><footer>Filed under
        ports</footer></article><section id=comments><article>{COMMENTS}</article></section></main><footer>{COMMENT_TEXT}""",
    "names": f"""<div class="page has-sidebar"><div id=cookieBanner>{COMMENT_TEXT}</div><div class=menu>{LINKS}</div>
        <div class=entry-content>{BODY}<form><p>Join our list</p><input><button>Go</button></form></div>
        <div class=comment-list>{COMMENTS}</div><div class=sidebar><p>{COMMENT_TEXT}</p></div></div>""",
    "no names": f"""<div class=x1>We use cookies to count visits.</div><div class=x2>{LINKS}</div>
        <div class=x3>{BODY}</div><div class=x4><h3>Replies</h3>{COMMENTS}</div>
        <div class=x5>All rights reserved by the Daily Post.</div>""",
    "table": f"<table><tr><td colspan=2>Daily Post<tr><td>{LINKS}<td>{BODY}<tr><td>All rights reserved.</table>",
    "one form": f"<form><nav>{LINKS}</nav><div>{BODY}</div><div class=footer>All rights reserved.</div></form>",
    "bare": BODY,
    "flat": f"<nav>{LINKS}</nav>{BODY}<div class=advert>{COMMENT_TEXT}</div><footer>{COMMENT_TEXT}</footer>",
}


@pytest.fixture(scope="module")
def model():
    return default_model()


def test_message_passing_matches_brute_force_marginals():
    parents = [-1, 0, 0, 2, 2, 4, 0]
    potentials = np.random.default_rng(0).normal(0, 2, (len(parents), 2))
    expected = np.zeros_like(potentials)
    total_weight = 0
    for labels in product((0, 1), repeat=len(parents)):
        cells = [
            (node, (*labels, 1)[parent])
            for node, parent in enumerate(parents)
            if labels[node]
        ]
        weight = np.exp(sum(potentials[cell] for cell in cells))
        total_weight += weight
        for cell in cells:
            expected[cell] += weight
    actual = Forest([parents, parents]).pair_marginals(np.tile(potentials, (2, 1)))
    assert actual == pytest.approx(np.tile(expected / total_weight, (2, 1)))


def test_extracts_exact_article_text_from_fixture_pages(spark):
    expected = []
    for page in read_fixture_rows("pages", "sf0.1"):
        blocks = re.split(
            "</?(?:h1|p|br|b)>",
            re.search("(?s)<article>(.*)</article>", page["html"])[1],
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    result_df = queries.page_main_texts(spark, get_fixture_dir("sf0.1"))
    assert_rows(result_df, expected)
    assert "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_hand_written_layouts(model, layout):
    assert extract_main_texts([LAYOUTS[layout]], model) == [ARTICLE_TEXT]


def test_accuracy_on_held_out_pages(model):
    pages, expected_texts = zip(
        *generate_synthetic_pages(300, first_seed=10**6), strict=True
    )
    line_sets = [
        [set(text.split("\n")) for text in pair]
        for pair in zip(extract_main_texts(pages, model), expected_texts, strict=True)
    ]
    assert sum(len(actual & expected) for actual, expected in line_sets) > 0.9 * sum(
        len(actual | expected) for actual, expected in line_sets
    )


def test_training_on_custom_labels_determines_extracted_content(spark):
    rows = [
        (f"<nav>{LINKS}</nav><p>{FIRST_PARAGRAPH}</p><pre>x = {i}</pre>", f"x = {i}")
        for i in range(30)
    ]
    labelled_df = create_small_dataframe(
        spark, [*rows, (None, "a"), ("<p>a", None)], "html STRING, main_text STRING"
    )
    assert extract_main_texts(
        [f"<p>{SECOND_PARAGRAPH}</p><pre>y = 1</pre>"],
        train(labelled_df, sample_pages=20),
    ) == ["y = 1"]
    with pytest.raises(ValueError, match="no labelled pages"):
        train(labelled_df.limit(0))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>a&amp;b &#x41;&nbsp;\n c<i>d</i><br>e<p>f &lt;g&gt; &copy",
            ["a&b A cd", "e", "f <g> ©"],
        ),
        (
            "<title>t</title><script>x = '</p>'</script><style>p {}</style>a<!-- b -->c",
            ["ac"],
        ),
        ("a<span hidden>b</span>c<div style='display: none'><p>d</div>e", ["ace"]),
        ("<b><p>a</b>b</p>c</div><![odd]>d<a href='cut", ["ab", "cd"]),
    ],
)
def test_parse_html_extracts_visible_text(page, texts):
    assert list(filter(None, parse_html(page).texts)) == texts


@settings(deadline=None, max_examples=300, derandomize=True, database=None)
@given(
    parts=st.lists(
        st.sampled_from(
            "<,</,>,<!,<![,&,#,p,li,td,tr,a,b,h1,svg,div,p hidden, ".split(",")
        )
    )
)
def test_tolerates_malformed_html(model, parts):
    tags = "".join(
        f"<{part}>x" if i % 3 else f"</{part}>" for i, part in enumerate(parts)
    )
    assert len(extract_main_texts(["".join(parts), tags], model)) == 2


def test_handles_edge_case_rows(spark, model):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        (BODY, ARTICLE_TEXT),
        (BODY, ARTICLE_TEXT),
        (f"{FIRST_PARAGRAPH}🙂",) * 2,
    ]
    cases += [
        ("<div>" * 5000 + BODY, ARTICLE_TEXT),
        (
            "<article>" + f"<p>{FIRST_PARAGRAPH}" * 5000,
            "\n".join([FIRST_PARAGRAPH] * 5000),
        ),
    ]
    pages_df = create_small_dataframe(
        spark,
        [(page, 1, None) for page, _ in cases],
        "html STRING, text INT, url STRING",
    )
    assert_rows(
        extract(pages_df, model),
        [(page, text, None, len(text)) for page, text in cases],
    )
    assert extract(pages_df.limit(0), model).collect() == []
