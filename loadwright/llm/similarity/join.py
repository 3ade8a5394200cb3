"""Near-duplicate clustering using an exact Jaccard self-join on word shingles.

1. Rows with identical shingle sets are counted and deduplicated to one representative.
2. `pruning` filters out sets with too many shingles that occur in no other set.
3. `tiles` partitions the remaining sets into bounded tiles, and `skipping` joins each tile.
4. `components` computes connected components from the resulting links.

Candidates are never capped or sampled. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    struct,
    xxhash64,
    zeroifnull,
)

from loadwright.llm.batches import make_text_udf
from loadwright.llm.frames import (
    filter_by_key,
    pack_columns,
    materialise_and_clean_up,
    unpack_columns,
    sanitise_text,
)
from loadwright.llm.similarity.components import connected_components
from loadwright.llm.similarity.pruning import find_isolated_keys
from loadwright.llm.similarity.shingles import set_summaries, shingle_sets
from loadwright.llm.similarity.tiles import BLOCK_SHINGLES, link_similar_sets
from loadwright.operators.skew import skew_aware_lookup
from loadwright.sources.scratch import stage, stage_with_metrics


def similarity_classes(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster `docs` (doc_id, text) by the Jaccard similarity of their `width`-word shingle sets.

    Two rows are linked if their similarity is at least `threshold`. Returns one row per input row:
    doc_id, n_shingles, component_id (the smallest doc_id in the row's connected component, including
    its own) and n_links (the number of other rows directly linked to it).

    Null texts and texts without words are never linked. Texts are compared in full, regardless of
    length. Duplicate rows are linked like any other copies. Ids are only labels: a row with a null
    id is still compared, but component_id is null only if the component has no other id. Other
    columns are ignored, and empty input produces empty output.
    """
    classes = _classify(docs, width, threshold, block_shingles)
    return classes.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row with the smallest doc_id per `similarity_classes` cluster, with all its columns."""
    classes = _classify(docs, width, threshold, BLOCK_SHINGLES).filter(
        col("n_links") > 0
    )
    key_counts = classes.groupBy("key", "leads").count()
    duplicate_keys = stage(key_counts.filter(~col("leads") | (col("count") > 1)))
    rows = pack_columns(docs, key=_row_key())
    deduplicated = filter_by_key(rows, duplicate_keys, "left_anti")
    duplicate_representatives = duplicate_keys.filter("leads")
    if not duplicate_representatives.isEmpty():
        deduplicated = deduplicated.unionByName(
            filter_by_key(rows, duplicate_representatives).dropDuplicates(["key"])
        )
    return unpack_columns(deduplicated)


def _row_key() -> Column:
    return xxhash64("doc_id", "text")


def _classify(
    docs: DataFrame, width: int, threshold: float, block_shingles: int
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        "doc_id", _row_key().alias("key"), sanitise_text().alias("text")
    )
    summary_udf = make_text_udf(
        partial(set_summaries, width=width), "n_shingles long, digest binary"
    )
    shingles_udf = make_text_udf(partial(shingle_sets, width=width), "array<long>")

    def build_classes() -> DataFrame:
        summaries = texts.select("doc_id", "key", summary_udf("text").alias("set"))
        rows, metrics = stage_with_metrics(
            summaries.select("doc_id", "key", "set.*"), shingles=F.sum("n_shingles")
        )
        distinct_sets = stage(_distinct_sets(rows))
        isolated_keys = find_isolated_keys(
            texts, width, exact_threshold, metrics["shingles"] or 0
        )
        candidate_keys = stage(
            distinct_sets.select("key", "copies").join(
                isolated_keys, "key", "left_anti"
            )
        )
        sets = (
            filter_by_key(texts, candidate_keys)
            .dropDuplicates(["key"])
            .join(candidate_keys, "key")
            .select("key", "copies", shingles_udf("text").alias("shingles"))
        )
        links = stage(link_similar_sets(stage(sets), exact_threshold, block_shingles))
        return _assign_component_ids(rows, distinct_sets, links)

    return materialise_and_clean_up(docs.sparkSession, build_classes)


def _distinct_sets(rows: DataFrame) -> DataFrame:
    """Deduplicate the non-empty sets, identifying each by the key of its `first` row."""
    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "key")
    return (
        rows.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
        .withColumn("key", col("first.key"))
    )


def _assign_component_ids(
    rows: DataFrame, distinct_sets: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute component ids and link counts per distinct set and join them back to all rows."""
    edges = links.filter("root < key").select(col("key").alias("node"), "root")
    roots = connected_components(edges).withColumnRenamed("node", "key")
    linked_sets = stage(
        distinct_sets.join(
            links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left"
        )
        .withColumn("n_links", zeroifnull("links") + col("copies") - 1)
        .filter(col("n_links") > 0)
        .join(roots, "key", "left")
        .select("digest", "first", "n_links", coalesce("root", "key").alias("root"))
    )
    representatives = linked_sets.groupBy("root").agg(F.min("first").alias("leader"))
    labelled_sets = skew_aware_lookup(
        linked_sets, representatives, {"root": col("root")}
    )
    component_lookup = stage(labelled_sets.select("digest", "leader", "n_links"))
    return skew_aware_lookup(rows, component_lookup, {"digest": col("digest")}).select(
        "doc_id",
        "key",
        "n_shingles",
        coalesce("leader.doc_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
        (coalesce("leader.key", "key") == col("key")).alias("leads"),
    )
