"""Tests for the production queries, run against the sample corpus."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import duckdb
import pytest

from loadwright.llm import queries, statements
from tests.llm.corpus import make_documents_df, reference_counts, reference_secret_spans
from tests.support import collect_rows


@pytest.fixture(scope="module")
def docs(spark, sample_folder):
    rows = queries.read_table(spark, sample_folder, "documents").collect()
    return {row.doc_id: row for row in rows}


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.texts_without_boilerplate, statements.TEXTS_WITHOUT_BOILERPLATE_SQL),
        (queries.exact_copies, statements.EXACT_DUPLICATES_SQL),
        (queries.near_copies, statements.NEAR_DUPLICATES_SQL),
    ],
    ids=["lines", "exact", "near"],
)
def test_query_matches_reference_sql(spark, sample_folder, query, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_folder}/documents.parquet").create_view("documents")
        assert collect_rows(query(spark, sample_folder)) == Counter(
            conn.sql(sql).fetchall()
        )


def test_quality_verdicts(spark, sample_folder, docs):
    rows = queries.quality_verdicts(spark, sample_folder).collect()
    assert {row[0]: row[1:6] for row in rows} == {
        doc_id: reference_counts(doc.text) for doc_id, doc in docs.items()
    }
    for row in rows:
        assert row.base_failed == (
            row.n_words < 20 or row.n_repeat_words > 0.3 * row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_url_verdicts(spark, sample_folder):
    verdicts_df = queries.url_verdicts(spark, sample_folder)
    assert verdicts_df.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    unmatched_rows = verdicts_df.filter("rule IS NULL").collect()
    is_correct = [
        (row.verdict == "block") == ("-" in row.host) for row in unmatched_rows
    ]
    assert sum(is_correct) > 0.97 * len(unmatched_rows)


def test_language_accuracy_on_held_out_documents(spark, sample_folder, docs):
    predictions = queries.predicted_languages(spark, sample_folder).collect()
    is_correct = [
        row.lang_pred == docs[row.doc_id].lang for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(docs) and sum(is_correct) > 0.97 * len(is_correct) > 0
    )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake test data.
    texts = ['😀 Token = "0123456789abcdef"', "password = elevenchars", None]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row[1:5] for row in rows] == [
        (1, 0, 1, sha256(b"assign:2:27,hex:11:27").hexdigest()),
        *[(0, 0, 0, sha256(b"").hexdigest())] * 2,
    ]


def test_secret_spans(spark, sample_folder, docs):
    rows = queries.secret_spans(spark, sample_folder).collect()
    mismatch_count = 0
    for row in rows:
        spans = reference_secret_spans(docs[row.doc_id].text, whole_matches=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert row[1:4] == tuple(
            serialized_spans.count(kind) for kind in ("assign", "access", "hex")
        )
        mismatch_count += row.spans != serialized_spans
    assert len(rows) == len(docs) and mismatch_count < 0.005 * len(docs)


def test_tokens_decode_to_original_text(spark, sample_folder, docs):
    digests_df = queries.token_digests(spark, sample_folder).select(
        "doc_id", "decoded_sha256"
    )
    expected = {
        doc_id: sha256(doc.text.encode()).hexdigest() for doc_id, doc in docs.items()
    }
    assert dict(digests_df.collect()) == expected


def test_mixture_token_count_matches_corpus_size(spark, sample_folder, docs):
    total_tokens = sum(
        row.n_tokens for row in queries.source_mixture(spark, sample_folder).collect()
    )
    assert total_tokens == pytest.approx(
        sum(len(doc.text.split()) for doc in docs.values()), rel=0.03
    )
