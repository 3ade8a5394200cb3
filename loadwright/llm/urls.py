"""URL filtering by explicit rules, falling back to gradient-boosted trees on lexical features."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    transform,
    translate,
    try_divide,
    when,
    zeroifnull,
)

from loadwright.llm.frames import (
    bounded_sample,
    pack_columns,
    unpack_columns,
    sanitise_text,
)
from loadwright.operators.skew import skew_aware_lookup
from loadwright.sources.scratch import stage, stage_with_metrics

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Match a host's last label and its last two labels. The former keeps its leading dot so that the
# two suffix types cannot collide.
_SUFFIX_PATTERNS = {"ending": r"\.[^.]*\z", "domain": r"(?<![^.])[^.]+\.[^.]*\z"}
# Statistics for rarer suffixes would leak their URLs' labels into the features (target leakage).
_MIN_SUFFIX_URLS = 20


@dataclass(frozen=True)
class UrlModel:
    """A GBT model, the host suffix statistics it uses as features, and the prior block rate."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    prior: float

    def score(self, df: DataFrame) -> DataFrame:
        """Add block_probability for the `url` of each row."""
        if self.trees is None:
            return df.withColumn("block_probability", lit(self.prior))
        scored = self.trees.transform(
            _vectorise_features(_with_features(df, self.suffixes))
        )
        probability = vector_to_array(col("probability"))[1]
        return scored.select(*df.columns, probability.alias("block_probability"))


def url_host(url: Column | str) -> Column:
    """Extract the host with ASCII letters lower-cased, or an empty string if there is none.

    The host runs from the first `://` to the next `/`, `?`, `#` or the end of the URL.
    """
    host = regexp_extract(sanitise_text(url), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path: everything after the host, up to `?`, `#` or the end of the URL."""
    return regexp_extract(sanitise_text(url), _HOST_AND_PATH_PATTERN, 2)


def label_by_terms(urls: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Generate weak labels as a fallback: `blocked` is true if any word in the host is in `terms`."""
    words = split(url_host("url"), "[^a-z]+")
    return urls.select("url", arrays_overlap(words, lit(list(terms))).alias("blocked"))


def fit_url_model(
    labelled: DataFrame, max_examples: int = 50_000, trees: int = 12, depth: int = 3
) -> UrlModel:
    """Fit a URL model on `labelled` (url, blocked), dropping rows with a null in either column.

    Suffix statistics use all rows, while the trees are fitted on a sample of at most `max_examples`.
    If the sample has only one class, the model always predicts it; if it is empty, the model allows
    every URL.
    """
    valid_rows = labelled.select(
        "url", col("blocked").cast("double").alias("label")
    ).dropna()
    suffixes = stage(
        valid_rows.select(
            explode(array(*map(_extract_suffix, _SUFFIX_PATTERNS))).alias("suffix"),
            "label",
        )
        .groupBy("suffix")
        .agg(count("*").alias("urls"), avg("label").alias("block_rate"))
        .filter(col("urls") >= _MIN_SUFFIX_URLS)
    )
    sample, metrics = stage_with_metrics(
        bounded_sample(valid_rows, max_examples), prior=avg("label")
    )
    prior = metrics["prior"] or 0.0
    if prior in (0.0, 1.0):
        return UrlModel(None, suffixes, prior)
    examples = stage(
        _with_features(sample, suffixes).select("features", "label").repartition(1)
    )
    classifier = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=0)
    return UrlModel(
        classifier.setCheckpointInterval(-1).fit(_vectorise_features(examples)),
        suffixes,
        prior,
    )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Mapping[str, str], threshold: float = 0.5
) -> DataFrame:
    """Add host, path, rule, verdict and block_probability for each row's `url`.

    `rules` is a small mapping such as {"example.net/en/": ALLOW}. A rule matches its host and all
    subdomains when the URL's path starts with the rule's path. The longest matching rule takes
    precedence, with ties going to the first. If no rule matches, the URL is blocked when its
    probability exceeds `threshold`.

    A null URL, or one without `://`, has an empty host and path and falls back to the model. Rows
    are classified independently, output columns overwrite any of the same name, and empty input
    produces empty output.
    """
    scored = model.score(pack_columns(pages, url=sanitise_text("url")))
    scored = scored.withColumns({"host": url_host("url"), "path": url_path("url")})
    rule_matches = (
        when(_matches_rule(rule), array(lit(rule), lit(rules[rule])))
        for rule in sorted(rules, key=len, reverse=True)
    )
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    decision = coalesce(*rule_matches, array(lit(None), model_verdict))
    return unpack_columns(
        scored,
        host=col("host"),
        path=col("path"),
        rule=decision[0],
        verdict=decision[1],
        block_probability=col("block_probability"),
    )


def lexical_features(url: Column) -> dict[str, Column]:
    """Return the model features derived from the URL string alone."""
    host, path, query = (
        url_host(url),
        url_path(url),
        regexp_extract(url, r"^[^?#]*\?([^#]*)", 1),
    )

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": count_matches(host, r"\."),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": try_divide(count_matches(url, "[0-9]"), length(url)),
        "host_digit_ratio": try_divide(count_matches(host, "[0-9]"), length(host)),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&]+"),
        "query_length": length(query),
        "extension_length": length(regexp_extract(path, r"\.([^./]*)\z", 1)),
    }


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of `text` in bits per character.

    The text is bound to a lambda argument so that its expression is evaluated only once.
    """

    def compute_entropy(value: Column) -> Column:
        def add_term(acc: Column, character: Column) -> Column:
            probability = 1 - try_divide(
                length(replace(value, character)), length(value)
            )
            return acc - probability * log2(probability)

        return aggregate(array_distinct(split(value, "")), lit(0.0), add_term)

    return transform(array(text), compute_entropy)[0]


def _extract_suffix(name: str) -> Column:
    return regexp_extract(url_host("url"), _SUFFIX_PATTERNS[name], 0)


def _with_features(df: DataFrame, suffixes: DataFrame) -> DataFrame:
    columns, features = df.columns, list(lexical_features(col("url")).values())
    for name in _SUFFIX_PATTERNS:
        suffix_stats = suffixes.toDF("suffix", f"{name}_urls", f"{name}_block_rate")
        df = df.withColumn(name, _extract_suffix(name))
        df = skew_aware_lookup(df, suffix_stats, {"suffix": col(name)})
        features += [log1p(f"{name}_urls"), col(f"{name}_block_rate")]
    values = array(*(zeroifnull(feature).cast("double") for feature in features))
    return df.select(*columns, values.alias("features"))


def _vectorise_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("features")))


def _matches_rule(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    host_matches = concat(lit("."), "host").endswith(f".{host}")
    return host_matches & col("path").startswith(slash + path)
