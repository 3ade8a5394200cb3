"""Exact deduplication using an extendible hash index on shared storage.

A text's key is the hash of its bytes with whitespace removed. The directory maps a key's leading
bits to a bucket, so each bucket covers a key range. While a bucket exceeds capacity, the directory
doubles and that bucket splits; the others are referenced by twice as many slots. Each bucket is
processed by one task, which resolves hash collisions by chaining texts and comparing their bytes.

Splitting cannot help with a hot key that fills a bucket on its own, such as a text duplicated a
billion times. Hot keys are salted across overflow pages, each processed by one task. Results are
then merged across pages by comparing one representative of each distinct text (a chain `link`).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    max_by,
    pmod,
    rank,
    replace,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from loadwright.llm.frames import (
    WHITESPACE,
    pack_columns,
    materialise_and_clean_up,
    unpack_columns,
    sanitise_text,
)
from loadwright.operators.skew import skew_aware_lookup
from loadwright.sources.scratch import (
    new_scratch_path,
    scratch_scope,
    stage_with_metrics,
)

BUCKET_BYTES = 1 << 20

_KEY_BITS = 63
# The directory is broadcast and has at most 2^20 slots. Buckets are sized so that the corpus fills
# at most 2^18 of them, which limits the overflow keys, also broadcast, to 2^20.
_MAX_DEPTH = 20
_MAX_FULL_BUCKETS = 1 << 18
_OVERFLOW_FRACTION = 0.25
_ENTRY_BYTES = 64


@dataclass(frozen=True)
class HashIndex:
    """Index tables: `directory` (slot, bucket) and `entries` (one row per document).

    A bucket id is the common bit prefix of its keys, preceded by a sentinel 1 bit.
    """

    directory: DataFrame
    entries: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> HashIndex:
        return cls(
            *(spark.read.parquet(f"{path}/{name}") for name in ("directory", "entries"))
        )

    def groups(self) -> DataFrame:
        """Return one row per document with doc_id, keep_id, group_size, kept and text_sha256."""
        join_keys = ["key", "page", "link"]
        merged_df = (
            self.entries.filter(isnotnull("content"))
            .groupBy("key", "content")
            .agg(
                F.sum("size").alias("size"),
                F.min("best").alias("best"),
                collect_list(struct("page", "link")).alias("places"),
            )
            .select("key", inline("places"), "size", "best")
        )
        salted_df = (
            self.entries.filter("spread")
            .drop("size", "best")
            .join(merged_df, join_keys)
        )
        return (
            self.entries.filter("NOT spread")
            .unionByName(salted_df)
            .select(
                "doc_id",
                col("best.doc_id").alias("keep_id"),
                col("size").alias("group_size"),
                (col("heads_link") & (col("page") == col("best.page"))).alias("kept"),
                lower(F.hex("sha256")).alias("text_sha256"),
            )
        )


def build_index(
    docs: DataFrame,
    path: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    hash_function: Callable[[Column], Column] = xxhash64,
) -> HashIndex:
    """Index `docs` (doc_id, text) at a new shared `path`, which defaults to scratch storage.

    Texts of any length are duplicates if they match after removing ASCII whitespace; null is
    treated as empty. Each group keeps the text with the most code points, breaking ties by smallest
    doc_id, nulls last. Identical rows are all counted and exactly one is kept. Other columns are
    ignored, and empty input produces an empty index. The result does not depend on the choice of
    64-bit `hash_function`.
    """
    spark = docs.sparkSession
    path = path or new_scratch_path(spark)
    hashed_df = docs.select(
        "doc_id",
        length(sanitise_text()).alias("length"),
        _normalised_content().alias("content"),
    ).withColumn(
        "key", shiftrightunsigned(hash_function(col("content")), 64 - _KEY_BITS)
    )

    with scratch_scope(spark):
        load = F.sum(length("content") + _ENTRY_BYTES).alias("load")
        loads_df, metrics = stage_with_metrics(
            hashed_df.groupBy("key").agg(load), total=F.sum("load")
        )
        total_bytes = metrics["total"] or 0
        capacity = max(bucket_bytes, math.ceil(total_bytes / _MAX_FULL_BUCKETS))
        is_hot_key = col("load") > capacity * _OVERFLOW_FRACTION
        # At any smaller depth, the average bucket would exceed capacity.
        depth = (total_bytes // capacity).bit_length()
        directory, depth = _grow_directory(
            loads_df.filter(~is_hot_key), depth, capacity
        )
        directory.write.parquet(f"{path}/directory")

        n_pages = ceil(col("load") / capacity)
        pages_df = loads_df.filter(is_hot_key).select("key", n_pages.alias("pages"))
        bucketed_df = _with_bucket(hashed_df, directory, depth).join(
            broadcast(pages_df), "key", "left"
        )
        page = zeroifnull(1 + pmod(xxhash64("doc_id", spark_partition_id()), "pages"))
        _resolve_hash_chains(bucketed_df.withColumn("page", page)).write.parquet(
            f"{path}/entries"
        )
    return HashIndex.open(spark, path)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` (doc_id, text) by the rules of `build_index`, preserving all columns.

    Ids may be null or non-unique. Ties on id, text and length are broken arbitrarily.
    """
    join_keys = {name: col(name) for name in ("doc_id", "text_sha256")}
    duplicates_df = materialise_and_clean_up(
        docs.sparkSession,
        lambda: build_index(docs)
        .groups()
        .filter(col("group_size") > 1)
        .groupBy(*join_keys)
        .agg(bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay"))
        .filter(~col("all_stay"))
        .drop("all_stay"),
    )
    df = pack_columns(
        docs, doc_id=col("doc_id"), text_sha256=sha2(_normalised_content(), 256)
    )
    deduped_df = skew_aware_lookup(
        df, duplicates_df, join_keys, "left_anti", null_safe=True
    ).select("row")
    tied_keys_df = duplicates_df.filter("one_stays")
    if not tied_keys_df.isEmpty():
        longest = max_by("row", length(sanitise_text("row.text"))).alias("row")
        candidates_df = skew_aware_lookup(
            df, tied_keys_df, join_keys, "left_semi", null_safe=True
        )
        deduped_df = deduped_df.union(
            candidates_df.groupBy(*join_keys).agg(longest).select("row")
        )
    return unpack_columns(deduped_df)


def _normalised_content() -> Column:
    """Return the text as bytes with whitespace removed, for duplicate comparison."""
    stripped = reduce(
        lambda text, char: replace(text, lit(char)), WHITESPACE, sanitise_text()
    )
    return stripped.cast("binary")


def _with_bucket(df: DataFrame, directory: DataFrame, depth: int) -> DataFrame:
    slot = shiftright("key", _KEY_BITS - depth)
    return (
        df.withColumn("slot", slot)
        .join(broadcast(directory), "slot", "left")
        .drop("slot")
    )


def _grow_directory(
    loads_df: DataFrame, depth: int, capacity: int
) -> tuple[DataFrame, int]:
    """Double the directory until all buckets fit, up to `_MAX_DEPTH`; return it and its depth."""
    slots_df = loads_df.sparkSession.range(1 << depth).toDF("slot")
    directory = slots_df.withColumn("bucket", col("slot") + (1 << depth))
    while depth < _MAX_DEPTH:
        by_bucket = _with_bucket(loads_df, directory, depth).groupBy("bucket")
        splits_df = by_bucket.agg((F.sum("load") > capacity).alias("splits"))
        flagged_df, metrics = stage_with_metrics(
            directory.join(broadcast(splits_df), "bucket", "left"),
            splits=count_if("splits"),
        )
        if not metrics["splits"]:
            break
        child_bucket = when(col("splits"), col("bucket") * 2 + col("bit"))
        directory = flagged_df.withColumn("bit", explode(lit([0, 1]))).select(
            (col("slot") * 2 + col("bit")).alias("slot"),
            coalesce(child_bucket, "bucket").alias("bucket"),
        )
        depth += 1
    return directory, depth


def _resolve_hash_chains(bucketed_df: DataFrame) -> DataFrame:
    """Assign each distinct text a `link` id within its key and page, and flag its best row."""
    key_window = Window.partitionBy("bucket", "page", "key").orderBy("content")
    content_window = key_window.rangeBetween(Window.currentRow, Window.currentRow)
    sort_key = struct(
        (-col("length")).alias("shortness"),
        isnull("doc_id").alias("nameless"),
        "doc_id",
        "page",
    )
    is_first = row_number().over(key_window.orderBy("content", "merit")) == rank().over(
        key_window
    )
    partitioned_df = (
        bucketed_df.repartition("bucket", "page")
        .withColumns({"merit": sort_key, "spread": zeroifnull("pages") > 1})
        .withColumn("heads_link", is_first)
    )
    return partitioned_df.select(
        "bucket",
        "key",
        "page",
        dense_rank().over(key_window).alias("link"),
        "doc_id",
        unhex(sha2("content", 256)).alias("sha256"),
        count("*").over(content_window).alias("size"),
        F.min("merit").over(content_window).alias("best"),
        "heads_link",
        "spread",
        when(col("spread") & col("heads_link"), col("content")).alias("content"),
    )
