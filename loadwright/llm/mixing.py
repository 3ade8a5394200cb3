"""Temperature mixing: sample sources in proportion to a power of their token shares.

The exponent is found by bisection: 1 keeps the natural shares and 0 makes them uniform. Each source
gets a quota of the token budget proportional to its weight. Its documents are hashed into blocks,
which are read in a new order every epoch until the quota is reached.

A source of n documents has about sqrt(n) blocks of about sqrt(n) documents. This bounds the window
size of both cumulative sums, across blocks and within the last block. Neither includes the text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    xxhash64,
    zeroifnull,
)

from loadwright.llm.frames import (
    WORD_PATTERN,
    pack_columns,
    materialise_and_clean_up,
    unpack_columns,
)
from loadwright.operators.skew import skew_aware_lookup
from loadwright.sources.scratch import stage

TARGET_ENTROPY = 0.995
MAX_EPOCHS = 4.0


def choose_exponent(
    size_counts: Mapping[int, int],
    budget: int,
    target_entropy: float,
    max_epochs: float,
) -> float:
    """Return the exponent closest to 1 that reaches `target_entropy`, subject to `max_epochs`.

    `size_counts` maps each positive token count to the number of sources of that size.
    `target_entropy` is a fraction of the entropy of uniform weights.
    """
    if budget > max_epochs * sum(
        tokens * count for tokens, count in size_counts.items()
    ):
        raise ValueError(
            f"{budget} tokens are more than {max_epochs} epochs of the corpus"
        )
    if sum(size_counts.values()) < 2:
        return 1.0
    tokens, n_sources = np.array(sorted(size_counts.items()), float).T

    def compute_weights(exponent: float) -> np.ndarray:
        return tokens**exponent / (n_sources @ tokens**exponent)

    def meets_entropy_target(exponent: float) -> bool:
        shares = compute_weights(exponent)
        return -(n_sources @ (shares * np.log(shares))) >= target_entropy * np.log(
            n_sources.sum()
        )

    def within_epoch_limit(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / tokens).max() <= max_epochs

    return max(
        _bisect(meets_entropy_target, 0.0, 1.0), _bisect(within_epoch_limit, 1.0, 0.0)
    )


def mix_sources(
    docs: DataFrame,
    tokens: Column | None = None,
    budget: int | None = None,
    target_entropy: float = TARGET_ENTROPY,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Sample about `budget` tokens (default: the corpus size) from `docs` (doc_id, text, source).

    Returns one row each time a document is sampled, with the input columns plus n_tokens, weight
    (of its source), epoch, block and progress. Existing columns with those names are replaced.
    Ordering by progress, which runs from 0 to 1 in every source, interleaves the blocks at the
    chosen weights.

    `tokens` defaults to the word count; null counts as 0. A null source is treated as its own
    source. Sources with no tokens are skipped, while empty documents are sampled with their block.
    Documents are never truncated, so a source can miss its quota by half a document. Duplicate rows
    are all counted and are sampled together. Empty input produces empty output.
    """
    token_count = regexp_count("text", lit(WORD_PATTERN)) if tokens is None else tokens
    packed_df = pack_columns(
        docs,
        source=col("source"),
        lot=xxhash64(lit(seed), "doc_id", "text"),
        n_tokens=zeroifnull(token_count).cast("long"),
    )

    def build_schedule() -> DataFrame:
        metadata_df = stage(packed_df.drop("row"))
        sources_df = stage(
            _compute_source_quotas(metadata_df, budget, target_entropy, max_epochs)
        )
        return _build_sampling_schedule(_with_block(metadata_df, sources_df), seed)

    schedule_df = materialise_and_clean_up(docs.sparkSession, build_schedule)
    assigned_df = _with_block(
        packed_df, stage(schedule_df.select("source", "blocks").distinct())
    )
    reads_df = schedule_df.drop("blocks").withColumnsRenamed(
        {"source": "visited", "block": "visit"}
    )
    same_block = col("source").eqNullSafe(col("visited")) & (
        col("block") == col("visit")
    )
    sampled_df = assigned_df.join(
        reads_df, same_block & (col("lot") <= col("last_lot"))
    )
    output_cols = ("n_tokens", "weight", "epoch", "block", "progress")
    return unpack_columns(sampled_df, **{name: col(name) for name in output_cols})


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Find the value nearest `target` that satisfies `predicate`, assumed true at `feasible`."""
    if predicate(target):
        return target
    for _ in range(50):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def _compute_source_quotas(
    metadata_df: DataFrame, budget: int | None, target_entropy: float, max_epochs: float
) -> DataFrame:
    """Compute the token total, block count, weight and quota of each source that has tokens."""
    sources_df = stage(
        metadata_df.groupBy("source")
        .agg(F.sum("n_tokens").alias("total"), ceil(sqrt(F.count("*"))).alias("blocks"))
        .filter(col("total") > 0)
    )
    # Safe to collect: t tokens give fewer than sqrt(2t) distinct totals, for any number of sources.
    size_counts = dict(sorted(sources_df.groupBy("total").count().collect()))
    if budget is None or not size_counts:
        budget = sum(total * count for total, count in size_counts.items())
    exponent = choose_exponent(size_counts, budget, target_entropy, max_epochs)
    normaliser = (
        sum(total**exponent * count for total, count in size_counts.items()) or 1.0
    )
    weight = F.pow("total", exponent) / normaliser
    return sources_df.withColumns(
        {"weight": weight, "quota": F.round(weight * budget).cast("long")}
    )


def _with_block(df: DataFrame, sources_df: DataFrame) -> DataFrame:
    joined_df = skew_aware_lookup(
        df, sources_df, {"source": col("source")}, "inner", null_safe=True
    )
    return joined_df.withColumn("block", pmod("lot", "blocks"))


def _build_sampling_schedule(metadata_df: DataFrame, seed: int) -> DataFrame:
    """Return one row per block read, with `last_lot` as the largest document hash to sample."""
    blocks_df = metadata_df.groupBy(
        "source", "total", "blocks", "weight", "quota", "block"
    ).agg(F.sum("n_tokens").alias("size"), F.max("lot").alias("last_lot"))
    epochs = sequence(lit(0), expr("(quota - 1) div total").cast("int"))
    epoch_window = Window.partitionBy("source", "epoch").orderBy(
        xxhash64(lit(seed), "source", "epoch", "block"), "block"
    )
    offset = (
        col("epoch") * col("total") + F.sum("size").over(epoch_window) - col("size")
    )
    reads_df = stage(
        blocks_df.filter(col("quota") > 0)
        .withColumn("epoch", explode(epochs))
        .withColumns({"room": col("quota") - offset, "progress": offset / col("quota")})
        .filter(col("room") >= 0)
    )

    schedule_cols = ["source", "blocks", "weight", "block", "epoch", "progress"]
    fits_quota = col("size") <= col("room")
    partial_df = reads_df.filter(~fits_quota).select(
        "source", "block", "epoch", "progress", "room"
    )
    cumulative_tokens = F.sum("size").over(Window.partitionBy("source").orderBy("lot"))
    cutoffs_df = (
        skew_aware_lookup(
            metadata_df,
            partial_df,
            {c: col(c) for c in ("source", "block")},
            "inner",
            True,
        )
        .groupBy(*schedule_cols, "room", "lot")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn(
            "mostly_fits", 2 * cumulative_tokens - col("size") <= 2 * col("room")
        )
        .filter("mostly_fits")
        .groupBy(*schedule_cols)
        .agg(F.max("lot").alias("last_lot"))
    )
    return (
        reads_df.filter(fits_quota)
        .select(*schedule_cols, "last_lot")
        .unionByName(cutoffs_df)
    )
