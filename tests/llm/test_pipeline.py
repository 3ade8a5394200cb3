from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import make_documents_df, generate_prose
from tests.support import collect_rows, collect_sorted_values

STAGES = dict(corpus_pipeline.STAGES)


def test_stages_remove_junk_boilerplate_and_near_duplicates(spark, sample_folder):
    rng = Random(0)
    clean_texts = [generate_prose(rng, 200) for _ in range(8)]
    # Synthetic noise: a shared footer, a near-duplicate and junk text.
    texts_with_footer = [f"{text}\nAll rights are reserved." for text in clean_texts]
    junk_text = " ".join(f"{word}###" for word in generate_prose(rng, 80).split())
    docs_df = make_documents_df(
        spark, [*texts_with_footer, "And " + clean_texts[0], junk_text, "Too short."]
    )

    filtered_df = STAGES["quality_rules"](spark, docs_df, sample_folder)
    assert collect_sorted_values(filtered_df, "doc_id") == list(range(9))
    cleaned_df = STAGES["line_dedup"](spark, filtered_df, sample_folder)
    assert set(collect_rows(cleaned_df, "text n_chars")) == {
        (t, len(t)) for t in (*clean_texts, "And " + clean_texts[0])
    }
    assert collect_sorted_values(
        STAGES["near_duplicates"](spark, cleaned_df, sample_folder), "text"
    ) == sorted(clean_texts)


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_rules", {6, 7, None}),
        ("line_dedup", {*range(1, 9), None}),
        ("near_duplicates", {*range(1, 9), None}),
        ("source_mixing", {4, 5, 6, None}),
        ("byte_bpe", {*range(1, 9), None}),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(
    spark, sample_folder, odd_docs, no_docs, name, ids
):
    result_df = STAGES[name](spark, odd_docs, sample_folder)
    assert name == "byte_bpe" or result_df.dtypes == no_docs.dtypes
    assert {row.doc_id for row in result_df.collect()} >= ids
    assert STAGES[name](spark, no_docs, sample_folder).collect() == []


def test_pipeline_tokenizes_sample_corpus(spark, data_root):
    rows = corpus_pipeline.run(spark, str(data_root / "sf0.001")).collect()
    digests_by_id = {row.doc_id: row.decoded_sha256 for row in rows}
    assert 100 < len(set(digests_by_id.values())) == len(digests_by_id) < len(rows)
    assert all(len(row.token_ids) == row.n_tokens > 0 for row in rows)
