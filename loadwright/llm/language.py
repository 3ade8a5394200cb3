"""Language identification by selecting the PPM model that compresses each text best."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    log2,
    shiftright,
    size,
    struct,
    when,
)

from loadwright.llm.batches import (
    factorize,
    broadcast_model,
    iter_slices,
    make_text_udf,
)
from loadwright.llm.frames import pack_columns, unpack_columns, sanitise_text
from loadwright.llm.ppm import MAX_ORDER, ContextTree, extract_ngrams
from loadwright.sources.scratch import scratch_scope, stage

UNDETERMINED = "und"

_ROOT = 1


def fit_language_models(
    docs: DataFrame, order: int = 3, max_entries: int = 2_000_000
) -> dict[str, ContextTree]:
    """Fit one PPM model per language on `docs` (text, lang), with contexts of up to `order` bytes.

    Rows missing a language or text are ignored, and duplicate rows are all counted. The trees are
    broadcast, so each tree's rarest nodes are pruned to stay within `max_entries` entries in total.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in iter_slices(texts):
                    ngrams, counts = pc.value_counts(
                        extract_ngrams(texts[chunk], order)[0]
                    ).flatten()
                    columns = [pa.repeat(lang, len(ngrams)), ngrams, counts]
                    yield pa.record_batch(columns, ["lang", "gram", "count"])

    ngram_counts_df = (
        docs.select(col("lang").cast("string"), sanitise_text().alias("text"))
        .filter(isnotnull("lang"))
        .mapInArrow(count_ngrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    with scratch_scope(docs.sparkSession):
        entries = _prune_nodes(
            stage(_aggregate_context_nodes(ngram_counts_df, order)), max_entries
        ).toArrow()
    trees = {}
    for lang in sorted(entries["lang"].unique().to_pylist()):
        lang_entries = entries.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree(
            lang_entries["gram"].to_numpy(), lang_entries["count"].to_numpy(), order
        )
    return trees


def identify_languages(docs: DataFrame, models: Mapping[str, ContextTree]) -> DataFrame:
    """Predict the language of each full `text`, adding or replacing lang_pred, score and bits.

    `bits` is the shortest code length, and `score` is that language's posterior under a uniform
    prior. Ties go to the first language in `models`. If a text is null or has no letters, or
    `models` is empty, the result is `und` with score 0 and null bits. Rows are scored
    independently, and empty input produces empty output.
    """
    undetermined = struct(
        lit(UNDETERMINED).alias("lang_pred"),
        lit(0.0).alias("score"),
        lit(None).cast("double").alias("bits"),
    )
    prediction = undetermined
    if models:
        models_bc = broadcast_model(docs.sparkSession, dict(models))
        predict = make_text_udf(
            lambda texts: _predict_language(texts, models_bc.value),
            "lang_pred string, score double, bits double",
        )
        prediction = when(col("text").rlike(r"\p{L}"), predict("text")).otherwise(
            undetermined
        )
    scored_df = pack_columns(docs, verdict=prediction)
    return unpack_columns(
        scored_df, **{c: col("verdict")[c] for c in ("lang_pred", "score", "bits")}
    )


def _aggregate_context_nodes(ngram_counts_df: DataFrame, order: int) -> DataFrame:
    """Roll up n-gram counts to all shorter contexts. Each node has at most 256 `entries`."""
    ngram = col("gram")
    sentinel_bits = (1 << 8 * (depth + 1) for depth in range(order + 1))
    suffixes = (
        when(ngram >= bit, ngram.bitwiseAND(bit - 1) + bit) for bit in sentinel_bits
    )
    return (
        ngram_counts_df.withColumn("gram", explode(array_compact(array(*suffixes))))
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang", shiftright("gram", 8).alias("node"))
        .agg(
            F.sum("count").alias("total"),
            collect_list(struct("gram", "count")).alias("entries"),
        )
    )


def _prune_nodes(nodes_df: DataFrame, max_entries: int) -> DataFrame:
    """Return the entries of each language's root and most frequent nodes.

    A node is never more frequent than its parent, so the retained nodes still form trees. Nodes are
    kept or pruned by whole frequency levels, of which there are at most a few hundred.
    """
    roots_df = nodes_df.filter(col("node") == _ROOT).select(
        "lang", col("total").alias("bytes")
    )
    rarity = floor(4 * log2(col("bytes") / col("total")))
    ranked_df = nodes_df.join(stage(roots_df), "lang").withColumn(
        "level", when(col("node") == _ROOT, -1).otherwise(rarity)
    )
    level_sizes = dict(
        sorted(ranked_df.groupBy("level").agg(F.sum(size("entries"))).collect())
    )
    if level_sizes.get(-1, 0) > max_entries:
        raise ValueError(
            f"{max_entries} entries are too few for the single bytes of all languages"
        )
    cumulative_sizes = zip(level_sizes, accumulate(level_sizes.values()))
    retained_levels = (
        level for level, n_entries in cumulative_sizes if n_entries <= max_entries
    )
    retained_df = ranked_df.filter(col("level") <= max(retained_levels, default=-1))
    return retained_df.select("lang", inline("entries"))


def _predict_language(
    texts: pa.Array, models: Mapping[str, ContextTree]
) -> pa.StructArray:
    ngrams, offsets = extract_ngrams(texts, max(tree.order for tree in models.values()))
    codes, uniques = factorize(ngrams)
    non_empty = np.flatnonzero(np.diff(offsets))
    bits = np.zeros((len(models), len(texts)))
    for row, tree in zip(bits, models.values()):
        row[non_empty] = np.add.reduceat(
            tree.code_lengths(uniques).take(codes), offsets[non_empty]
        )
    min_bits = bits.min(axis=0)
    predicted_langs = pa.array(list(models)).take(bits.argmin(axis=0))
    columns = [predicted_langs, 1 / np.exp2(min_bits - bits).sum(axis=0), min_bits]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "bits"])
