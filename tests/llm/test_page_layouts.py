"""Main texts of uncommon page layouts, and of whole tables. The pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from tidemark.llm.main_text import add_main_text, extract_main_text, page_text

TEXT = "The river was high this spring, and the boats stayed at the quay for weeks."


@pytest.mark.parametrize("wrapper", ['<div class="content has-sidebar">', '<div class="no-sidebar">', '<div class="page notice">', "<my-page>"])
def test_names_of_wrappers_do_not_hide_the_article(wrapper):
    assert extract_main_text(f"<body>{wrapper}<article><p>{TEXT}<p>{TEXT}</article>") == f"{TEXT}\n{TEXT}"
    assert extract_main_text(f"<body>{wrapper}<div><p>{TEXT}<p>{TEXT}</div>") == f"{TEXT}\n{TEXT}"


def test_sections_with_ids_from_their_headings():
    page = f"""<article><section id="related-work"><h2>Related work</h2><p>{TEXT}</section>
      <section id="comments"><p>{TEXT} says a reader</section><section id="related-posts"><p>More</section></article>"""
    assert extract_main_text(page) == f"Related work\n{TEXT}"


def test_unknown_elements_and_breaks_stay_within_their_line():
    page = f"<article><p>The <acronym>WHO</acronym> said<br>that <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds.<hr><p>{TEXT}</article>"
    assert extract_main_text(page) == f"The WHO said that x=1 holds.\n{TEXT}"


@pytest.mark.parametrize("unit", ["<div>a", "<div><li>a", "<p><b>a</i></section>", "<ul><li><div>a", "<x-y>a<td>"])
def test_long_pages_of_unclosed_tags_take_little_time(unit):
    page = unit * (800_000 // len(unit))
    begin = time.perf_counter()
    extract_main_text(f"<body>{page}")
    assert time.perf_counter() - begin < 15


def test_whole_tables(spark, sf001):
    rows = [(1, f"<article>{TEXT}</article>", 5), (1, f"<article>{TEXT}</article>", 5), (None, None, 6), (2, "", 7), (3, f"<article>{TEXT * 5000}", 8)]
    table = spark.createDataFrame(rows, "page_id long, html string, text int")
    got = [(r["page_id"], len(r["text"])) for r in add_main_text(table).orderBy("page_id").collect()]
    assert got == [(None, 0), (1, len(TEXT)), (1, len(TEXT)), (2, 0), (3, 5000 * len(TEXT))]
    assert add_main_text(table.where("page_id > 9")).count() == 0
    pages = page_text(spark, sf001)
    assert pages.columns == ["page_id", "url", "text", "n_chars"] and pages.where("n_chars != length(text) or n_chars = 0").count() == 0
