from __future__ import annotations

from fractions import Fraction
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit

from loadwright.llm.similarity.components import connected_components
from loadwright.llm.similarity.join import drop_near_duplicates, similarity_classes
from loadwright.llm.similarity.pruning import find_isolated_keys
from loadwright.llm.similarity.skipping import BlockIndex, find_similar_sets
from tests.llm.corpus import make_documents_df, reference_components, generate_prose
from tests.support import multiset, make_df, collect_rows, collect_sorted_values


def flatten_token_sets(sets) -> tuple[np.ndarray, np.ndarray]:
    return np.array([t for tokens in sets for t in tokens]), np.array(
        [len(s) for s in sets]
    )


def generate_near_duplicates(rng: Random) -> list[str]:
    """Generate clusters of incrementally edited texts, templated texts and unrelated texts."""
    texts = [generate_prose(rng, rng.randint(1, 80)) for _ in range(40)]
    for size, length in ((130, 70), (25, 200), (12, 12), (8, 2)):
        cluster = [generate_prose(rng, length).split()]
        while len(cluster) < size:
            variant = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 2)):
                pos = rng.randrange(len(variant) + 1)
                variant[pos : pos + rng.randint(0, 1)] = generate_prose(
                    rng, rng.randint(0, 1)
                ).split()
            cluster.append(variant)
        texts += [
            rng.choice((str, str.upper))(" ".join(variant)) for variant in cluster
        ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(5, 40))) for _ in range(40)]
    for length in (9, 14, 24, 60):
        template = generate_prose(rng, length)
        texts += [f"{template} {length}-{i // 2}" for i in range(7)]
        texts += [template] * (length != 9)
    rng.shuffle(texts)
    return [*texts, None, ""]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 24), max_size=5), min_size=1, max_size=15),
    st.integers(1, 22),
    st.sampled_from(["0.3", "0.5", "0.8", "0.9", "1"]),
)
def test_find_similar_sets_matches_brute_force(changes, base_size, threshold):
    sets, threshold = [set(range(base_size)) ^ c or {0} for c in changes], Fraction(
        threshold
    )
    actual = find_similar_sets(
        *flatten_token_sets(sets), np.ones(len(sets), bool), threshold
    )
    assert sorted((set_id, list(matches)) for set_id, matches in actual) == [
        (i, [j for j, b in enumerate(sets) if len(a & b) >= threshold * len(a | b)])
        for i, a in enumerate(sets)
    ]


def test_block_index_skips_entries_past_position_bound():
    common = list(range(10))
    skipped_sets = [[*common[:7], *range(100 * n, 100 * n + 3)] for n in range(1, 20)]
    other_sets = [[*common[7:], *range(100 * n, 100 * n + 7)] for n in range(20, 60)]
    index = BlockIndex(
        *flatten_token_sets([common, *skipped_sets, *other_sets]), Fraction("0.8")
    )
    assert set(index.holders[index.entries_to_visit(0)]) == {0}


def test_similar_sets_reuse_a_single_probe(monkeypatch):
    probes, original_probe = [], BlockIndex.probe
    monkeypatch.setattr(
        BlockIndex, "probe", lambda self, n: probes.append(n) or original_probe(self, n)
    )
    sets = [[*range(100), 100 + n] for n in range(30)]
    actual = list(
        find_similar_sets(*flatten_token_sets(sets), np.ones(30, bool), Fraction("0.9"))
    )
    assert probes == [0] and [len(matches) for _, matches in actual] == [30] * 30


@pytest.mark.parametrize(
    "width, threshold, broadcast", [(3, "0.9", "10m"), (5, "0.8", "-1")]
)
def test_similarity_classes_match_all_pairs_reference(
    spark, configure, width, threshold, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    texts = generate_near_duplicates(Random(width))
    docs_df = make_documents_df(spark, texts).repartition(3)
    classes_df = similarity_classes(
        docs_df, width, float(threshold), block_shingles=700
    )
    assert collect_rows(classes_df) == multiset(
        *reference_components(texts, width, threshold)
    )


def test_templated_pages_skip_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(tile, threshold):
        raise AssertionError("twins were dealt into a tile")

    monkeypatch.setattr("loadwright.llm.similarity.tiles._link", fail_if_called)
    text = concat(lit(generate_prose(Random(0), 40)), "doc_id")
    docs_df = spark.range(5000).toDF("doc_id").withColumn("text", text)
    assert collect_rows(similarity_classes(docs_df), "component_id n_links") == {
        (0, 4999): 5000
    }


def test_prunes_only_texts_without_candidate_matches(spark):
    texts = ["a b c d e f g h i j", "a b c d e f g h i", "a b c d e f g h x y", "p q r"]
    keyed_df = make_df(spark, "key long, text string", *enumerate(texts)).repartition(2)
    assert collect_sorted_values(
        find_isolated_keys(keyed_df, 1, Fraction("0.9"), 32), "key"
    ) == [2, 3]


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(999, leaf) for leaf in range(100, 130)]
    components_df = connected_components(make_df(spark, "node long, root long", *edges))
    expected_star = [(node, 100) for node in (*range(101, 130), 999)]
    assert collect_rows(components_df) == multiset(
        *((node, 0) for node in range(1, 60)), *expected_star
    )


def test_deduplication_keeps_one_row_per_class_and_all_columns(odd_docs):
    null_id_duplicate_df = odd_docs.filter("doc_id = 4").withColumn(
        "doc_id", lit(None).cast("long")
    )
    deduplicated_df = drop_near_duplicates(odd_docs.union(null_id_duplicate_df))
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_rows(deduplicated_df, "doc_id") == multiset(
        *((n,) for n in (None, *range(1, 9)))
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).count() == 0


def test_zero_threshold_raises(no_docs):
    with pytest.raises(ValueError):
        similarity_classes(no_docs, threshold=0)
