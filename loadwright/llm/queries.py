"""Run the corpus operators with production parameters on a directory of Parquet tables.

The tables are documents (doc_id, text, lang, source, n_chars), labels (doc_id, quality) for a
subset of the documents, and pages (page_id, url).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from loadwright.llm.bpe import Tokenizer
from loadwright.llm.crf import Crf
from loadwright.llm.exact_dedup import build_index
from loadwright.llm.language import fit_language_models, identify_languages
from loadwright.llm.mixing import mix_sources
from loadwright.llm.quality import fit_line_model, score_quality
from loadwright.llm.secret_examples import generate_training_examples
from loadwright.llm.secret_scan import (
    BASE_PATTERNS,
    TAGGED,
    find_secrets,
    fit_secret_tagger,
    sample_passages,
)
from loadwright.llm.similarity.join import similarity_classes
from loadwright.llm.site_lines import drop_boilerplate_lines
from loadwright.llm.urls import (
    ALLOW,
    BLOCK,
    fit_url_model,
    classify_urls,
    label_by_terms,
)

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
# Hostname terms that indicate advertising, adult, gambling, pharmacy and spam sites.
BLOCKED_TERMS = (
    "ads adult bet bets casino pharma pills poker porn spam viagra warez xxx".split()
)
NUM_SECRET_EXAMPLES = 2000


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def load_multilingual_tokenizer(
    spark: SparkSession, vocab_dir: str | None = None
) -> Tokenizer:
    """Load the production tokenizer from `vocab_dir`, defaulting to $TOKENIZER_DIR."""
    return Tokenizer.from_file(
        spark, f"{vocab_dir or os.environ['TOKENIZER_DIR']}/{VOCABULARY}"
    )


def build_line_model(spark: SparkSession, sf_dir: str) -> Crf:
    """Fit the quality filter's line model on the labelled documents in `sf_dir`."""
    return fit_line_model(
        *(read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, content ratio and `kept` flag."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return score_quality(docs, build_line_model(spark, sf_dir)).drop(
        "text", "boilerplate_lines"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using explicit rules or the URL model."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    model = fit_url_model(label_by_terms(pages.dropna(subset="url"), BLOCKED_TERMS))
    return classify_urls(pages, model, URL_RULES).drop("url")


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    fold = crc32(col("doc_id").cast("string")) % 3
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(1)
    )
    models = fit_language_models(docs.filter(~col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), models).drop(
        "text"
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex match spans."""

    def filter_by_kind(predicate) -> Column:
        return F.filter("secrets", lambda span: predicate(span["kind"]))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    docs = read_table(spark, sf_dir, "documents")
    tagger = fit_secret_tagger(
        generate_training_examples(sample_passages(docs), NUM_SECRET_EXAMPLES)
    )
    counts = {
        f"n_{kind}": size(filter_by_kind(lit(kind).eqNullSafe))
        for kind in BASE_PATTERNS
    }
    return find_secrets(docs, tagger, whole_matches=True).select(
        "doc_id",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        sha2(format_spans(filter_by_kind(lambda kind: kind != TAGGED)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def texts_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that repeat too often within a host, using `source` as the host."""
    cleaned = drop_boilerplate_lines(
        read_table(spark, sf_dir, "documents"), col("source")
    )
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped_lines", "text")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to its canonical copy under exact deduplication, ignoring whitespace."""
    return build_index(read_table(spark, sf_dir, "documents")).groups()


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents with word trigram Jaccard similarity >= 0.9."""
    return similarity_classes(
        read_table(spark, sf_dir, "documents"), width=3, threshold=0.9
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    tokens = load_multilingual_tokenizer(spark).round_trip("text", keep_ids=False)
    docs = read_table(spark, sf_dir, "documents")
    return docs.select("doc_id", tokens.alias("tokens")).select("doc_id", "tokens.*")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with nearly uniform source weights."""
    mixture = mix_sources(read_table(spark, sf_dir, "documents"))
    return mixture.select(
        "doc_id", "source", "n_tokens", "weight", "epoch", "block", "progress"
    )
