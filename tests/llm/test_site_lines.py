from __future__ import annotations

from pyspark.sql.functions import col

from loadwright.llm.site_lines import boilerplate_lines, drop_boilerplate_lines
from loadwright.llm.urls import url_host
from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tests.support import multiset, make_df, collect_rows


def test_boilerplate_is_detected_per_host(spark, small_and_large):
    rows = [(f"http://A.example/{n}", f" Menu\r\nown {n}\n\nMenu") for n in range(3)]
    rows += [
        ("http://b.example/", f"Menu\nb {n}" if n < 2 else f"b {n}") for n in range(4)
    ]
    rows += [(None, "Nowhere")] * 2
    pages_df = make_df(spark, "url string, text string", *rows)
    cleaned_df = drop_boilerplate_lines(
        pages_df, url_host("url"), max_share=0.5, min_pages=2
    )
    assert collect_rows(cleaned_df, "text n_dropped_lines") == multiset(
        *((f"own {n}\n", 2) for n in range(3)),
        *((text, 0) for url, text in rows if url == "http://b.example/"),
        *[("", 1)] * 2,
    )


def test_lines_count_once_per_page_and_null_texts_count_as_pages(spark):
    pages_df = make_documents_df(spark, ["a\na\na\nb", "b", None])
    boilerplate_df = boilerplate_lines(
        pages_df, col("source"), max_share=0.5, min_pages=1
    )
    assert collect_rows(boilerplate_df, "pages host_pages") == multiset((2, 3))


def test_drops_all_lines_in_large_boilerplate_list(spark):
    shared_lines = [f"line {n}" for n in range(3000)]
    pages_df = make_documents_df(
        spark, ["\n".join([*shared_lines, f"own {n}"]) for n in range(2)]
    )
    cleaned_df = drop_boilerplate_lines(
        pages_df, col("source"), max_share=0.5, min_pages=2
    )
    assert collect_rows(cleaned_df, "text n_lines") == multiset(
        ("own 0", 3001), ("own 1", 3001)
    )


def test_edge_case_rows_pass_through_unchanged(odd_docs):
    cleaned_df = drop_boilerplate_lines(odd_docs, col("source"))
    assert cleaned_df.columns == [*odd_docs.columns, "n_lines", "n_dropped_lines"]
    assert collect_rows(cleaned_df, "doc_id text host") == multiset(
        *((*row[:2], "mine") for row in make_edge_case_rows())
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_boilerplate_lines(no_docs, col("source")).count() == 0
