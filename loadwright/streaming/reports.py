"""Incrementally updated data quality reports for streams. Late-arriving rows count as usual."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from loadwright.functions.predicates import has_null
from loadwright.operators.relations import distinct_keys
from loadwright.operators.sizing import prefilter_stored_rows
from loadwright.operators.skew import flag_membership
from loadwright.sources.parquet import read_parquet
from loadwright.sources.scratch import stage, stage_with_metrics
from loadwright.sources.target import TargetSchema
from loadwright.streaming.copies import deduplicate_increment
from loadwright.streaming.ledger import Ledger
from loadwright.streaming.runner import StreamOptions, start_load


def read_report(target: TargetSchema, options: StreamOptions) -> DataFrame:
    """Read the report for the stream named in `options`, as of its latest micro-batch."""
    return target.read(_get_report_table_name(options))


def watch_repeated_keys(
    target: TargetSchema,
    stream_df: DataFrame,
    key_cols: Sequence[str],
    sequence_col: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Report keys that appear with more than one sequence number, however far apart they arrive.

    Messages with a null sequence number go to the quarantine table named after the stream.
    """
    keyed_df = stream_df.filter(~has_null(key_cols)).select(*key_cols, sequence_col)
    sequence_number = col(sequence_col)
    first_col = f"first_{sequence_col}"
    last_col = f"last_{sequence_col}"
    report_table = _get_report_table_name(options)
    entry_cols = {
        "message_count": lit(1).cast("bigint"),
        first_col: sequence_number,
        last_col: sequence_number,
    }
    agg_fns = {"message_count": F.sum, first_col: F.min, last_col: F.max}
    ledger = Ledger(target, f"{options.name}.keys", key_cols, agg_fns)
    report_schema = keyed_df.withColumns(entry_cols).drop(sequence_col).schema
    target.add_side_table(
        report_table, report_schema, options.partition_by(target.spark, key_cols)
    )

    def load_batch(batch_df: DataFrame) -> None:
        deduplicated_df = deduplicate_increment(
            target, options.name, batch_df, sequence_col
        )
        previous_df, added_df = ledger.add(
            ledger.fold(deduplicated_df.withColumns(entry_cols))
        )
        existing_df = prefilter_stored_rows(previous_df, added_df, key_cols).withColumn(
            "_is_new", lit(False)
        )
        totals_df = (
            added_df.withColumn("_is_new", lit(True))
            .unionByName(existing_df)
            .groupBy(*key_cols)
            .agg(
                *(
                    agg_fn(c).alias(c)
                    for c, agg_fn in {**agg_fns, "_is_new": bool_or}.items()
                )
            )
        )
        updates_df = totals_df.filter("_is_new AND message_count > 1").drop("_is_new")
        updates_df, stats = stage_with_metrics(updates_df, keys=count("*"))
        if stats["keys"]:
            affected_df = target.withdraw(report_table, lambda _: updates_df)
            target.append(
                report_table,
                affected_df.join(updates_df, list(key_cols), "left_anti").unionByName(
                    updates_df
                ),
            )

    return start_load(target, keyed_df, load_batch, options)


def watch_violations(
    target: TargetSchema,
    table: str,
    stream_df: DataFrame,
    group_cols: Sequence[str],
    sequence_col: str,
    options: StreamOptions,
    *,
    parents_by: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Count incoming rows and violations of a table's row-level rules, grouped by `group_cols`.

    Duplicates are included, and one row can count toward multiple violations. See `Binding` for
    `parents_by`.
    """
    definition = target.definition[table]
    source_cols = {
        column: column for column in definition.columns if column in stream_df.columns
    }
    source_cols.update(parents_by or {})
    required_cols = [
        source_cols[column] for column in definition.required if column in source_cols
    ]
    references = {
        c: target.definition[p]
        for c, p in definition.references.items()
        if c in source_cols
    }
    count_cols = [
        "row_count",
        "null_required_rows",
        *(f"unknown_{c}_rows" for c in references),
    ]
    max_sequence_col = f"max_{sequence_col}"

    def pre_aggregate(batch_df: DataFrame) -> DataFrame:
        """Aggregate before the parent lookup so that a hot key is looked up once per group."""
        return batch_df.groupBy(
            *dict.fromkeys([*group_cols, *(source_cols[c] for c in references)])
        ).agg(
            count("*").alias("row_count"),
            count_if(has_null(required_cols)).alias("null_required_rows"),
            F.max(sequence_col).alias(max_sequence_col),
        )

    def count_orphan_rows(summary_df: DataFrame) -> DataFrame:
        for column, parent in references.items():
            join_key = (parents_by or {}).get(column, parent.key)
            lookup_keys_df = summary_df.select(col(source_cols[column]).alias(join_key))
            candidates_df = prefilter_stored_rows(
                target.read(parent.name), lookup_keys_df, [join_key]
            )
            parent_keys_df = distinct_keys(candidates_df, [join_key])
            is_orphan = isnotnull(source_cols[column]) & ~col("_known")
            summary_df = (
                flag_membership(
                    summary_df, col(source_cols[column]), parent_keys_df, "_known"
                )
                .withColumn(
                    f"unknown_{column}_rows", is_orphan.cast("int") * col("row_count")
                )
                .drop("_known")
            )
        return summary_df.select(*group_cols, *count_cols, max_sequence_col)

    def load_batch(batch_df: DataFrame) -> None:
        totals_df = (
            target.read(report_table)
            .unionByName(count_orphan_rows(stage(pre_aggregate(batch_df))))
            .groupBy(*group_cols)
            .agg(
                *(F.sum(name).alias(name) for name in count_cols),
                F.max(max_sequence_col).alias(max_sequence_col),
            )
        )
        target.clear(report_table)
        target.append(report_table, totals_df)

    report_table = _get_report_table_name(options)
    empty_df = read_parquet(target.spark, [], stream_df.schema)
    target.add_side_table(
        report_table, count_orphan_rows(pre_aggregate(empty_df)).schema
    )
    return start_load(target, stream_df, load_batch, options)


def _get_report_table_name(options: StreamOptions) -> str:
    return f"{options.name}.report"
