"""Load prepared data models into a fixed relational schema with Spark."""

from loadwright.counter import KeyCounter
from loadwright.definitions import (
    LOAD_TIME,
    NEW_UUID,
    Field,
    SchemaDefinition,
    Table,
    registry_tables,
)
from loadwright.errors import LoadError
from loadwright.operators.registry_config import RegistryConfig
from loadwright.plans.identifiers import fill_identifiers
from loadwright.plans.insert import (
    insert,
    report_violations,
    retry_refused,
    try_replace,
)
from loadwright.plans.intake import Binding, LoadResult
from loadwright.plans.natural_transfer import transfer_by_natural_keys
from loadwright.plans.quarantine import read_quarantine
from loadwright.plans.registry import (
    refused_entries,
    register_baskets,
    register_datasets,
)
from loadwright.plans.split import split_schema
from loadwright.plans.upsert import failed_batches, upsert, upsert_patches
from loadwright.session import build_session
from loadwright.sources.target import TargetSchema
from loadwright.streaming.append import append_stream
from loadwright.streaming.parents_first import ParentGate
from loadwright.streaming.reports import (
    read_report,
    watch_repeated_keys,
    watch_violations,
)
from loadwright.streaming.runner import StreamOptions
from loadwright.streaming.upsert import upsert_stream

__all__ = [
    "LOAD_TIME",
    "NEW_UUID",
    "Binding",
    "Field",
    "KeyCounter",
    "LoadError",
    "LoadResult",
    "ParentGate",
    "RegistryConfig",
    "SchemaDefinition",
    "StreamOptions",
    "Table",
    "TargetSchema",
    "append_stream",
    "build_session",
    "failed_batches",
    "fill_identifiers",
    "insert",
    "read_quarantine",
    "read_report",
    "refused_entries",
    "register_baskets",
    "register_datasets",
    "registry_tables",
    "report_violations",
    "retry_refused",
    "split_schema",
    "transfer_by_natural_keys",
    "try_replace",
    "upsert",
    "upsert_patches",
    "upsert_stream",
    "watch_repeated_keys",
    "watch_violations",
]
