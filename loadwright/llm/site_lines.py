"""Remove boilerplate lines repeated across a site's pages, such as menus, footers and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    log2,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from loadwright.llm.frames import (
    pack_columns,
    materialise_and_clean_up,
    trim_whitespace,
    unpack_columns,
)
from loadwright.operators.skew import skew_aware_lookup
from loadwright.sources.scratch import stage

MAX_PAGE_FRACTION = 0.02
MIN_PAGES = 5


def boilerplate_lines(
    pages: DataFrame,
    host: Column,
    max_share: float = MAX_PAGE_FRACTION,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Find lines that occur on more than `max_share` of a host's pages and on at least `min_pages`.

    Returns host, line (a 64-bit hash), pages and host_pages. Text is split on line feeds, and lines
    are trimmed before comparison. Each line counts once per page, and blank lines are ignored.
    """
    lines = pages.select(host.alias("host"), split("text", "\n").alias("lines"))
    hashes = array_distinct(transform("lines", _line_hash))
    frequent_lines = (
        lines.select("host", explode(hashes).alias("line"))
        .filter(col("line") != _line_hash(lit("")))
        .groupBy("host", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    host_totals = lines.groupBy("host").agg(count("*").alias("host_pages"))
    host_totals = stage(host_totals.filter(col("host_pages") >= min_pages))
    line_counts = skew_aware_lookup(
        stage(frequent_lines), host_totals, {"host": col("host")}, "inner", True
    )
    return line_counts.filter(col("pages") / col("host_pages") > max_share)


def drop_boilerplate_lines(
    pages: DataFrame,
    host: Column,
    max_share: float = MAX_PAGE_FRACTION,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove the `boilerplate_lines` from each page's `text`; add n_lines and n_dropped_lines.

    All rows and other columns are preserved, except that output columns overwrite any of the same
    name. A null text stays null and has no lines, but counts as a page. A page containing only
    boilerplate becomes empty. Null is treated as a regular host, and duplicate rows count as
    separate pages. A line on exactly `max_share` of the pages is kept. Empty input produces empty
    output.

    A host's boilerplate list stays bounded as its page count grows: its length is less than the
    average number of lines per page divided by `max_share`.
    """
    boilerplate_by_host = materialise_and_clean_up(
        pages.sparkSession,
        lambda: boilerplate_lines(pages, host, max_share, min_pages)
        .groupBy("host")
        .agg(sort_array(collect_list("line")).alias("boilerplate")),
    )
    rows = skew_aware_lookup(
        pack_columns(pages, host=host),
        boilerplate_by_host,
        {"host": col("host")},
        "left",
        True,
    )
    rows = rows.withColumn("lines", split("row.text", "\n")).withColumn(
        "kept",
        F.filter(
            "lines",
            lambda line: ~_sorted_array_contains(col("boilerplate"), _line_hash(line)),
        ),
    )
    return unpack_columns(
        rows,
        text=array_join("kept", "\n"),
        n_lines=zeroifnull(array_size("lines")).cast("long"),
        n_dropped_lines=zeroifnull(array_size("lines") - array_size("kept")).cast(
            "long"
        ),
    )


def _line_hash(line: Column) -> Column:
    return xxhash64(trim_whitespace(line))


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Binary search a sorted, nullable array, avoiding the linear scan of `array_contains`."""

    def advance(state: Column, exponent: Column) -> Column:
        next_index = state["at"] + call_function("shiftleft", lit(1), exponent)
        can_advance = get(sorted_array, next_index) <= state["value"]
        return when(can_advance, state.withField("at", next_index)).otherwise(state)

    found = aggregate(
        sequence(log2(array_size(sorted_array)).cast("int"), lit(0)),
        struct(lit(0).alias("at"), value.alias("value")),
        advance,
        lambda state: get(sorted_array, state["at"]) == state["value"],
    )
    return coalesce(found, lit(False))
