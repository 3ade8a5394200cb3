"""Convert threads with quoted replies into chats in reply order, with the quotes removed.

A line's quote level is its number of leading `>` characters. The text at each level is split into
both lines and sentences, so partial and rewrapped quotes still match. These passages are
normalised to lowercase letters and digits, then hashed. A passage's source is the first message
in the conversation that contains it unquoted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    floor,
    format_string,
    inline,
    length,
    lit,
    lower,
    md5,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from loadwright.counter import KeyCounter
from loadwright.llm.frames import (
    materialise_and_clean_up,
    trim_whitespace,
    sanitise_text,
)
from loadwright.llm.reply_order import depth_first_order
from loadwright.operators.numbering import assign_keys
from loadwright.operators.skew import skew_aware_lookup
from loadwright.sources.scratch import stage

CHAT_TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"

_QUOTE_PREFIX_PATTERN = r"\A[ \t>]*"
# Matches a quoted line, or a preceding attribution line such as "On Monday, Kim wrote:".
_QUOTED_LINE_PATTERN = (
    r"(?dm)^(?:[ \t]*>.*|.*:(?<=\b(?:wrote|writes|said):)[ \t\r]*(?=\n\s*>))(?:\n|\z)"
)
# Matches everything except letters, digits, line feeds and sentence terminators.
_IGNORED_CHARS_PATTERN = r"[^\pL\pN\n.!?]+|[.!?](?!\s)"
# Normalise sentence terminators to a period, and Greek final sigma to regular sigma.
_NORMALISATION_MAP = {"!": ".", "?": ".", "\n\n": ".\n", "ς": "σ"}


def link_replies(messages: DataFrame) -> DataFrame:
    """Link each of the `messages` (conv_id, turn, role, text) to its parent and remove quotes.

    A message's parent is an earlier source of its quoted passages, taken from the lowest quote
    level that has one. Candidates are ranked by quoted characters, weighting a passage found in n
    messages by 1/n, with ties going to the latest. The fallback parent is the previous message.

    Returns conv_id, turn, role, content (the text without quotes), number and parent (zero-based
    indices in turn order), quote_level (the level that produced the link, or null), depth, and
    position (in depth-first reply order).

    Null text is treated as empty, null turns sort last, and messages with a null conv_id form one
    conversation. Identical rows are deduplicated. Distinct messages with the same turn are ordered
    by digest. Text is not truncated, other columns are ignored, and empty input produces empty
    output.
    """
    df = messages.select("conv_id", "turn", "role", sanitise_text().alias("text"))
    header = to_json(struct("conv_id", "turn", "role"))
    df = df.withColumn("digest", unhex(md5(concat(header, "text"))))
    links = materialise_and_clean_up(
        messages.sparkSession, lambda: _build_reply_trees(df)
    )
    content = trim_whitespace(regexp_replace("text", _QUOTED_LINE_PATTERN, ""))
    unquoted = df.withColumn("content", content).drop("text").dropDuplicates(["digest"])
    return unquoted.join(links, "digest").drop("digest")


def format_conversations(linked: DataFrame, max_messages: int = 64) -> DataFrame:
    """Aggregate the output of `link_replies` into chats: conv_id, part, messages and ChatML text.

    Conversations longer than `max_messages` are split into parts to bound row size. Quote-only
    messages appear in `messages` but are omitted from the text. A null role is rendered as
    `unknown`.
    """
    fields = (
        "position",
        "number",
        "parent",
        "depth",
        "quote_level",
        "turn",
        "role",
        "content",
    )
    non_empty_messages = F.filter("messages", lambda message: message["content"] != "")
    turns = transform(
        non_empty_messages,
        lambda message: format_string(
            CHAT_TURN_TEMPLATE,
            coalesce(message["role"], lit(UNKNOWN_ROLE)),
            message["content"],
        ),
    )
    return (
        linked.groupBy("conv_id", floor(col("position") / max_messages).alias("part"))
        .agg(sort_array(collect_list(struct(*fields))).alias("messages"))
        .withColumn("text", array_join(turns, ""))
    )


def extract_passages(text: Column) -> Column:
    """Return the distinct passages of a text as (level, hash, length) structs."""

    def parse_line(line: Column) -> Column:
        marker_count = regexp_count(
            regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), lit(">")
        )
        level = when(line.contains(">"), marker_count).otherwise(0)
        return struct(level.alias("level"), line.alias("body"))

    def split_passages(normalised: Column) -> Column:
        lines = split(replace(normalised, lit(".")), "\n")
        return concat(lines, split(replace(normalised, lit("\n")), r"\."))

    def extract_level(lines: Column, level: Column) -> Column:
        bodies = transform(
            lines, lambda line: when(line["level"] == level, line["body"])
        )
        normalised = lower(
            regexp_replace(array_join(bodies, "\n", ""), _IGNORED_CHARS_PATTERN, "")
        )
        for old, new in _NORMALISATION_MAP.items():
            normalised = replace(normalised, lit(old), lit(new))
        return transform(
            array_distinct(
                array_remove(_evaluate_once(normalised, split_passages), "")
            ),
            lambda passage: struct(
                level.alias("level"),
                xxhash64(passage).alias("hash"),
                length(passage).alias("length"),
            ),
        )

    def extract_all_levels(lines: Column) -> Column:
        levels = array_distinct(transform(lines, lambda line: line["level"]))
        return flatten(transform(levels, lambda level: extract_level(lines, level)))

    return _evaluate_once(transform(split(text, "\n"), parse_line), extract_all_levels)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once regardless of how often it is referenced."""
    return transform(array(value), func)[0]


def _build_reply_trees(df: DataFrame) -> DataFrame:
    """Return each message's position in its reply tree, keyed by digest, without shuffling text."""
    hashed = df.select(
        "conv_id", "turn", "digest", extract_passages(col("text")).alias("passages")
    )
    sort_cols = ["conv_id", "turn", "digest"]
    numbered = assign_keys(
        stage(hashed.dropDuplicates(["digest"])), KeyCounter(), sort_cols, "node"
    )
    trees = numbered.groupBy("conv_id").agg(
        F.min("node").alias("root"), count("*").alias("tree_size")
    )
    node, root = col("node"), col("root")
    nodes = numbered.select("conv_id", "digest", "node")
    nodes = stage(
        skew_aware_lookup(nodes, trees, {"conv_id": col("conv_id")}, null_safe=True)
        .join(_infer_parents_from_quotes(numbered), "node", "left")
        .withColumn("parent", coalesce("parent", when(node > root, node - 1)))
        .drop("conv_id")
    )
    return depth_first_order(nodes).select(
        "digest",
        (node - root).alias("number"),
        (col("parent") - root).alias("parent"),
        "quote_level",
        "depth",
        "position",
    )


def _infer_parents_from_quotes(messages: DataFrame) -> DataFrame:
    """Join quoted passages to their sources and select each message's top-ranked parent."""
    passages = messages.select("conv_id", "node", inline("passages"))
    sources = (
        passages.filter("level = 0")
        .groupBy("conv_id", "hash")
        .agg(F.min("node").alias("parent"), count("*").alias("holders"))
    )
    join_keys = {name: col(name) for name in ("conv_id", "hash")}
    candidates = (
        skew_aware_lookup(
            passages.filter("level > 0"), sources, join_keys, "inner", null_safe=True
        )
        .filter("parent < node")
        .groupBy("node", "level", "parent")
        .agg(F.sum(expr("1000L * length div holders")).alias("weight"))
    )
    best = F.max(struct((-col("level")).alias("shallowness"), "weight", "parent"))
    return (
        candidates.groupBy("node")
        .agg(best.alias("best"))
        .select("node", "best.parent", (-col("best.shallowness")).alias("quote_level"))
    )
