from __future__ import annotations

import textwrap
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwright.llm import quality
from loadwright.llm.quality import fit_line_model, score_quality, filter_by_quality
from loadwright.llm.queries import read_table
from loadwright.llm.text_profile import profile_texts
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    reference_counts,
    generate_prose,
)
from tests.support import multiset, make_df, collect_rows

COUNT_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words"


@pytest.fixture(scope="module")
def labelled(spark, sample_folder):
    return [read_table(spark, sample_folder, name) for name in ("documents", "labels")]


@pytest.fixture(scope="module")
def model(labelled):
    docs_df, labels_df = labelled
    return fit_line_model(docs_df, labels_df.filter("doc_id % 3 > 0"))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aab#é\u00a0\x1c \t\r\n\n", "a a a a ", "a b "]))
    )
)
def test_counts_match_reference(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    counts = profile_texts(pa.array(texts, pa.string())).counts
    assert list(zip(*counts.values())) == [reference_counts(text) for text in texts]


def test_held_out_predictions_match_labels(labelled, model):
    docs_df, labels_df = labelled
    held_out_df = docs_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    confusion_matrix = collect_rows(
        score_quality(held_out_df, model).filter("NOT base_failed"), "quality kept"
    )
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 4 * confusion_matrix[0, True]


def test_content_share_determines_whether_document_is_kept(spark, model):
    # Synthetic navigation menu and prose.
    menu = "Therapies | Catalogue | Checkout | Contacts | Imprint | Careers | Sitemap | Partners |"
    long_text, short_text = (
        generate_prose(Random(0), num_words).replace("\n", " ")
        for num_words in (150, 8)
    )
    docs_df = make_documents_df(
        spark, [f"{menu}\n\n{long_text}", f"{menu}\n{short_text}"]
    )
    rows_by_id = {row.doc_id: row for row in score_quality(docs_df, model).collect()}
    assert (
        rows_by_id[0].boilerplate_lines == [0]
        and 0.8 < rows_by_id[0].content_share < 1
        and rows_by_id[0].kept
    )
    assert not rows_by_id[1].base_failed and not rows_by_id[1].kept


def test_keeps_clean_text_regardless_of_formatting(spark, model):
    texts = [generate_prose(Random(seed), 120) for seed in range(10)]
    normalized_texts = [text.lower().replace(".", "") for text in texts]
    docs_df = make_documents_df(
        spark,
        [
            *normalized_texts,
            *(textwrap.fill(text, 72) for text in (*texts, *normalized_texts)),
        ],
    )
    assert filter_by_quality(docs_df, model).count() == 30


def test_handles_edge_case_rows(odd_docs, model):
    scored_df = score_quality(odd_docs, model)
    assert collect_rows(scored_df, COUNT_COLUMNS) == multiset(
        *(reference_counts(row[1]) for row in make_edge_case_rows())
    )
    filtered_df = filter_by_quality(odd_docs, model)
    assert collect_rows(filtered_df, "doc_id kept") == multiset(
        *((doc_id, "mine") for doc_id in (6, 7, 7, None))
    )


def test_training_examples_are_deduplicated_by_id(spark, monkeypatch):
    def count_training_lines(num_copies: int) -> int:
        docs_df = spark.range(num_copies).selectExpr("1L doc_id", "'Page ' || id text")
        return fit_line_model(
            docs_df, make_df(spark, "doc_id long, quality int", (1, 1))
        )

    monkeypatch.setattr(
        quality,
        "fit_crf",
        lambda features, starts, true_labels, labels: len(true_labels),
    )
    assert count_training_lines(5000) == count_training_lines(1)


def test_untrained_model_classifies_all_lines_as_content(spark, no_docs):
    untrained_model = fit_line_model(
        no_docs, make_df(spark, "doc_id long, quality int", (1, None))
    )
    assert score_quality(no_docs, untrained_model).count() == 0
    assert (
        score_quality(make_documents_df(spark, ["a | b"]), untrained_model)
        .first()
        .content_share
        == 1
    )
