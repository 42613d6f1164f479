"""Main texts of pages that are written carelessly. All pages are made up for the tests."""

import time

import pytest

from clickloom.llm.pages import main_text, page_texts

LONG = "A sentence of the article. " * 20


@pytest.mark.parametrize(
    "page, text",
    [
        ("<html><head><title>T</title><meta charset=utf-8><body><p>First.</p><p>Last.</p>", "First.\nLast."),
        ("<article><p>Before.</p><button>Press<p>After.</p></article>", "Before.\nPress\nAfter."),
        ("<article><p>Choose <select><option>one</select> and <button>go</button> on.</p></article>", "Choose and on."),
        ("<main><header><h1>Headline</h1></header><p>Text.</p></main>", "Headline\nText."),
        ("<article><p title=don't>Text.</p><p>It's more.</p></article>", "Text.\nIt's more."),
        ("<article><p title=\"a > b\" id='<i>'>Text.</p></article>", "Text."),
        ("<article><p>Text.</p></article><ol class='commentlist'><li>Great!</li></ol>", "Text."),
        (f"<body><div class=commentary><p>{LONG}</p></div></body>", LONG.strip()),
        ("<article><p>Text.</p><script>if (a < b) '</p>'</script><!-- <p>no</p> --><p>End.</p></article>", "Text.\nEnd."),
        ("<p>1 < 2 &amp; 3 &gt; 2</p>", "1 < 2 & 3 > 2"),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", ["<a b ", "<a b='", "<script ", "<button>", "<title>x", "<div class=ad>", "=' ", "<!", "</"])
def test_time_grows_with_the_length_of_broken_pages(part):
    def seconds(repeats):
        start = time.process_time()
        main_text(part * repeats)
        return time.process_time() - start

    seconds(100)
    assert seconds(40_000) < 12 * seconds(10_000) + 0.5


def test_repeated_rows_and_empty_tables(spark):
    schema = "page_id long, url string, html string, text string, n_chars string"
    rows = [(1, "u", "<p>Text.</p>", "x", "y")] * 2
    assert [r["text"] for r in page_texts(spark.createDataFrame(rows, schema)).collect()] == ["Text.", "Text."]
    assert page_texts(spark.createDataFrame([], schema)).count() == 0
