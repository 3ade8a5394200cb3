from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from loadwright.llm.mixing import choose_exponent, mix_sources
from tests.support import make_df, collect_rows

SOURCE_SIZES = {"large": 900, "small": 80, None: 20}


def expected_weights(exponent: float) -> dict:
    return {
        s: n**exponent / sum(m**exponent for m in SOURCE_SIZES.values())
        for s, n in SOURCE_SIZES.items()
    }


@pytest.fixture
def docs(spark):
    sources = [source for source, count in SOURCE_SIZES.items() for _ in range(count)]
    rows = ((doc_id, "ten words " * 5, source) for doc_id, source in enumerate(sources))
    return make_df(spark, "doc_id long, text string, source string", *rows)


def test_exponent_reaches_target_entropy_unless_capped_by_max_epochs():
    sizes = Counter(SOURCE_SIZES.values())
    uncapped_weights = expected_weights(choose_exponent(sizes, 1000, 0.9, 100)).values()
    assert -sum(w * math.log(w, 3) for w in uncapped_weights) == pytest.approx(0.9)
    assert expected_weights(choose_exponent(sizes, 1000, 0.9, 4))[
        None
    ] * 1000 / 20 == pytest.approx(4)
    assert choose_exponent(sizes, 1000, 0.1, 4) == choose_exponent({5: 1}, 5, 1, 4) == 1
    with pytest.raises(ValueError):
        choose_exponent(sizes, 4001, 0.9, 4)


def test_samples_sources_by_weight_in_shuffled_epochs(docs, small_and_large):
    sampled_rows = mix_sources(
        docs, budget=8000, target_entropy=0.8, max_epochs=10
    ).collect()
    weights = expected_weights(
        choose_exponent(Counter(10 * n for n in SOURCE_SIZES.values()), 8000, 0.8, 10)
    )
    for source, size in SOURCE_SIZES.items():
        source_rows = [row for row in sampled_rows if row.source == source]
        assert source_rows[0].weight == pytest.approx(weights[source])
        assert (
            abs(sum(row.n_tokens for row in source_rows) - 8000 * weights[source])
            <= 5.5
        )
        sample_counts = Counter(row.doc_id for row in source_rows)
        assert set(sample_counts.values()) <= {
            len(source_rows) // size,
            len(source_rows) // size + 1,
        }
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)

    schedule = sorted(
        {(r.progress, r.epoch, r.block) for r in sampled_rows if r.source == "small"}
    )
    first_epoch, second_epoch = (
        [block for _, epoch, block in schedule if epoch == n] for n in (0, 1)
    )
    assert sorted(first_epoch) == sorted(second_epoch) and first_epoch != second_epoch
    assert schedule[0][0] == 0 and schedule[-1][0] <= 1


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    def sample_rows(df, seed):
        return collect_rows(
            mix_sources(df, tokens=lit(3), seed=seed), "doc_id epoch progress"
        )

    assert (
        sample_rows(docs.repartition(5), 0)
        == sample_rows(docs, 0)
        != sample_rows(docs, 1)
    )


def test_proportional_weights_sample_each_row_of_nonempty_sources_once(odd_docs):
    sampled_df = mix_sources(odd_docs, target_entropy=0)
    expected_df = odd_docs.filter("source IS NOT NULL")
    assert collect_rows(sampled_df, "doc_id key") == collect_rows(
        expected_df, "doc_id key"
    )


def test_empty_input_returns_no_rows(no_docs):
    assert mix_sources(no_docs, budget=100).count() == 0
