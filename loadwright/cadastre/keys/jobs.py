"""Jobs for the shared key counter that generates `t_id` for all cadastre tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, isnotnull, isnull, when

from loadwright.cadastre.tables import (
    CADASTRE,
    MESSAGE_KEY,
    READING_KEY,
    SPRING_KEY,
    read,
    read_keys,
    working_copy,
)
from loadwright.counter import KeyCounter
from loadwright.operators import numbering
from loadwright.operators.key_space import (
    audit_counter_sync,
    get_high_water_marks,
    get_max_key,
    find_key_gaps,
)
from loadwright.operators.rekeying import WORKING_KEY, rekey, translate
from loadwright.operators.relations import (
    distinct_keys,
    filter_unique_key_rows,
    union_with_label,
)
from loadwright.operators.sizing import stage_for_join
from loadwright.plans.identifiers import fill_identifiers
from loadwright.sources.scratch import new_scratch_path
from loadwright.sources.target import TargetSchema

# Well above any key already allocated in the cadastre.
RESTART_KEY = 5_000_000_000


def key_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and next available key for each target table and for the whole schema."""
    return get_high_water_marks(read_keys(spark, data_dir, *CADASTRE.names))


def key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key ranges that no target table uses, for manual key assignment."""
    return find_key_gaps(read_keys(spark, data_dir, *CADASTRE.names).values())


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign feed rows sequential keys starting at 1, ordered by spring, time and message."""
    feed = read(spark, data_dir, "reading_feed").select("message_no", *MESSAGE_KEY)
    keyed = numbering.assign_keys(
        feed, KeyCounter(), ["spring_no", "measured_at", "message_no"]
    )
    return keyed.select("t_id", *feed.columns)


def assign_keys_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the counter at `RESTART_KEY`, then assign a key to each patch and each message."""
    target = TargetSchema.create(spark, new_scratch_path(spark), CADASTRE)
    with target.publishing():
        target.keys.restart(RESTART_KEY)

    keyed = {}
    for source, id_column in {
        "spring_patches": "patch_no",
        "reading_feed": "message_no",
    }.items():
        # Initialize the schema per source to simulate separate runs; the counter persists.
        run_target = TargetSchema.create(spark, target.root, CADASTRE)
        source_ids = distinct_keys(read(spark, data_dir, source), [id_column]).toDF(
            "source_no"
        )
        with run_target.publishing():
            keyed[source] = numbering.assign_keys(
                source_ids, run_target.keys, ["source_no"]
            )
    return union_with_label(keyed, "source_name").select(
        "t_id", "source_name", "source_no"
    )


def assign_keys_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing keys in the reading model, starting after the model's maximum key."""
    model = read(spark, data_dir, "reading_mirror")
    counter = KeyCounter()
    counter.advance_past(get_max_key([model.select("t_id")]))
    readings = model.select("t_id", *READING_KEY, isnull("t_id").alias("is_generated"))
    return numbering.fill_missing_keys(readings, counter, READING_KEY)


def assign_keys_after_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each `spring_no` in the model a key above all configured dataset and basket keys."""
    config_keys = read_keys(spark, data_dir, "dataset_config", "basket_config")
    counter = KeyCounter()
    counter.advance_past(get_max_key(config_keys.values()))
    spring_nos = distinct_keys(read(spark, data_dir, "spring_mirror"), SPRING_KEY)
    return numbering.assign_keys(spring_nos, counter, SPRING_KEY)


def rekey_with_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the working keys of both models to target keys, and remap their foreign keys.

    Rows with null or duplicate keys are excluded, as are the readings of excluded springs.
    """
    target = working_copy(spark, data_dir)
    springs = read(spark, data_dir, "spring_mirror").select(
        "t_id", *SPRING_KEY, "feeds"
    )
    readings = read(spark, data_dir, "reading_mirror").select("t_id", "spring")
    with target.publishing():
        springs = filter_unique_key_rows(springs, ["t_id"], SPRING_KEY)
        springs = rekey(springs, target.keys, target.read("springs"), SPRING_KEY)
        key_map = stage_for_join(readings, springs.select(WORKING_KEY, "t_id"))
        readings = translate(
            filter_unique_key_rows(readings, ["t_id"]), "spring", key_map
        )
        readings = rekey(readings.filter(isnotnull("spring")), target.keys)

    def select_keys(df: DataFrame, fk_column: str) -> DataFrame:
        return df.select(WORKING_KEY, "t_id", fk_column).toDF(
            "working_key", "t_id", "ref_key"
        )

    return union_with_label(
        {
            "springs": select_keys(translate(springs, "feeds", key_map), "feeds"),
            "readings": select_keys(readings, "spring"),
        }
    )


def reserve_key_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reserve a key range per feed origin, one key per message, so origins can load in parallel."""
    target = working_copy(spark, data_dir)
    feed = read(spark, data_dir, "reading_feed")
    key_counts = feed.groupBy("origin").agg(
        count_distinct("message_no").alias("key_count")
    )
    with target.publishing():
        return numbering.reserve_key_ranges(key_counts, target.keys, ["origin"])


def counter_sync_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where a counter synced from entry counts and the last model would reuse keys."""
    return audit_counter_sync(
        kept=read_keys(spark, data_dir, "spring_kinds").values(),
        seeded=read_keys(spark, data_dir, "dataset_config", "basket_config"),
        loaded=read_keys(spark, data_dir, "spring_mirror", "reading_mirror"),
    )


def generate_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing transfer identifiers and return each spring's value before and after."""
    springs = fill_identifiers(working_copy(spark, data_dir), "springs")
    existing_tid = when(~col("is_generated"), col("t_ili_tid"))
    return springs.select(
        "t_id", existing_tid.alias("kept_tid"), "is_generated", "t_ili_tid"
    )
