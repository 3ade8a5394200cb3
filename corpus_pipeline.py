"""Five-stage pipeline that filters, deduplicates, mixes and tokenizes raw documents.

Each stage takes (spark, docs, sf_dir), where `docs` has doc_id, text, lang, source and n_chars, and
`sf_dir` is the corpus directory. All stages except the last return exactly those five columns.
Each processes full texts, accepts nulls in any column, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from loadwright.llm.frames import WORD_PATTERN
from loadwright.llm.mixing import mix_sources
from loadwright.llm.quality import filter_by_quality
from loadwright.llm.queries import (
    build_line_model,
    load_multilingual_tokenizer,
    read_table,
)
from loadwright.llm.similarity.join import drop_near_duplicates
from loadwright.llm.site_lines import drop_boilerplate_lines
from loadwright.sources.scratch import IterationCheckpointer

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and mostly boilerplate documents.

    Null and empty texts count as short. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(
        docs.select(DOCUMENT_COLUMNS), build_line_model(spark, sf_dir)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated within a source, and drop documents that lose all their words.

    n_chars is recomputed for modified documents. All others, including null and empty ones, pass
    through unchanged. Duplicate rows count as separate documents.
    """
    cleaned = drop_boilerplate_lines(docs.select(DOCUMENT_COLUMNS), col("source"))
    changed = col("n_dropped_lines") > 0
    return (
        cleaned.filter(~changed | col("text").rlike(WORD_PATTERN))
        .withColumn("n_chars", when(changed, length("text")).otherwise(col("n_chars")))
        .select(DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest doc_id in each near-duplicate cluster.

    Documents are linked at a similarity threshold of 0.8 over 5-word shingles. Duplicate rows
    collapse to one. Documents without words never match and are all kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), width=5, threshold=0.8)


def mix_by_temperature(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample with near-uniform source weights, using the input word count as the budget.

    A document is returned once per draw, so it may repeat if its source is small or be omitted if
    its source is large. Sources without words are never sampled. Null is treated as its own source.
    """
    return mix_sources(docs.select(DOCUMENT_COLUMNS)).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded bytes.

    A null or empty text has no tokens.
    """
    tokens = load_multilingual_tokenizer(spark).round_trip("text").alias("tokens")
    return (
        docs.select("doc_id", "lang", "source", tokens)
        .select("*", "tokens.*")
        .drop("tokens")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_by_temperature),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, checkpointing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage_fn in STAGES:
        docs, _ = checkpointer.stage(stage_fn(spark, docs, sf_dir))
    return docs
