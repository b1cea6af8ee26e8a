"""Test main text extraction on synthetic, hand-written pages outside the tree's training set."""

import pytest

from reelspark.llm.html_blocks import extract_block_features, split_blocks
from reelspark.llm.html_extraction import extract_main_text, fit_block_tree
from reelspark.llm.labelled_pages import generate_labelled_pages
from reelspark.sources.tables import create_literal_table
from tests.llm.samples import generate_text, with_conflicting_columns
from tests.support import assert_rows

ONE = generate_text(60, 1)
TWO = generate_text(35, 2)
ASIDE = generate_text(45, 3)
ARTICLE = f"<h1>The title</h1><p>{ONE}<p>Short.<h2>Part two</h2><p>{TWO} <a href=/x>a link</a></p>"
MAIN_TEXT = f"The title\n{ONE}\nShort.\nPart two\n{TWO} a link"
MENU = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul>"
COMMENTS = f"<h3>Comments</h3><article><p>{generate_text(200, 4)}</p></article>"

LAYOUTS = [
    f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{ARTICLE}</article>"
    f"<section id=comments>{COMMENTS}</section></main><aside>{ASIDE}</aside><footer>{ASIDE}",
    f'<body class="sidebar"><div class="cookieBanner">{ASIDE}</div><div class="page has-sidebar">'
    f'<div class="entry-content">{ARTICLE}<div class="ad-slot">{ASIDE}</div></div>'
    f'<div id="sidebar"><div class="content"><p>{ASIDE}</p></div></div></div>',
    f"<body><div>{MENU}</div><div><p>{ASIDE}</p></div><div>{ARTICLE}</div><div><p>© A site</div>",
    f"<table><tr><td>{MENU}<td>{ARTICLE}<td><p>{ASIDE}</table>",
    f"<form><div>{MENU}</div><main>{ARTICLE}<p hidden>{ASIDE}</p><button>Like</button></main>",
    f"<article><header><h1>The title</h1></header><div>{ARTICLE[18:]}</div>{MENU}"
    f"<form><p>{ASIDE}</p></form></article>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_labelled_pages(spark))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b>\n c&nbsp;&amp;lt; &#233;<br>d</P>e", ["ab c &lt; é", "d", "e"]),
        (
            "<title>t</title><script>'</p>x'</script><STYLE>p{}</STYLE><!-- <p>c -->a",
            ["a"],
        ),
        (
            '<p title="a > b">1 < 2 <3</p><svg><title>t</title><text>x</text></svg>',
            ["1 < 2 <3"],
        ),
        ("<div style='display: none'><p>x</div>a<select><option>y</select>b<p", ["ab"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("<div>" * 50_000 + "deep &#" + "9" * 5000, ["deep \ufffd"]),
    ],
    ids=range(6),
)
def test_splits_html_into_text_blocks(html, blocks):
    assert [block.text for block in split_blocks(html)] == blocks


@pytest.mark.parametrize("opening", ["<div>", "<font size=2>"])
@pytest.mark.parametrize("depth", [300, 20_000])
def test_block_features_are_independent_of_nesting_depth(opening, depth):
    page = f"<div><p hidden>{ASIDE}</p>{LAYOUTS[0]}"
    shallow = split_blocks(page)
    deep = split_blocks(opening * depth + "</table>" * depth + page)
    assert [block.text for block in deep] == [block.text for block in shallow]
    assert (
        extract_block_features(deep).tolist()
        == extract_block_features(shallow).tolist()
    )


def test_deeply_nested_end_tags_do_not_close_outer_elements():
    html = "<div hidden>" + "<div>" * 300 + "</div>" * 300 + "unseen</div>seen"
    assert [block.text for block in split_blocks(html)] == ["seen"]


def test_extracts_main_text_from_layouts_and_edge_case_rows(spark, tree):
    paragraphs = [generate_text(50, n) for n in range(3000)]
    cases = dict.fromkeys(LAYOUTS, MAIN_TEXT) | dict.fromkeys(
        [None, "", f"<nav>{MENU}</nav>"], ""
    )
    cases |= {"<article><p>" + "<p>".join(paragraphs): "\n".join(paragraphs), ONE: ONE}
    rows = [*enumerate(cases), (0, LAYOUTS[0]), (None, LAYOUTS[1])]
    pages = with_conflicting_columns(
        create_literal_table(spark, rows, "page_id bigint, html string"), "text"
    )
    actual = extract_main_text(pages, tree).select("page_id", "text", "words")
    assert_rows(actual, [(page_id, cases[html], "own") for page_id, html in rows])


def test_accuracy_on_held_out_pages(spark, tree):
    pages = extract_main_text(generate_labelled_pages(spark, seed=1), tree).collect()
    actual, expected = (
        {(n, line) for n, page in enumerate(pages) for line in page[column].split("\n")}
        for column in ("text", "main_text")
    )
    assert len(actual & expected) >= 0.97 * max(len(actual), len(expected))


def test_training_labels_determine_extracted_text(spark):
    rows = [(layout, "Home\nAbout us") for layout in LAYOUTS * 3] + [(None, None)]
    train_df = create_literal_table(spark, rows, "html string, main_text string")
    assert (
        extract_main_text(train_df, fit_block_tree(train_df)).first().text
        == "Home\nAbout us"
    )
    assert fit_block_tree(train_df.limit(0)).share == 1
