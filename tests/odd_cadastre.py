"""Generate a small synthetic cadastre with the edge cases the table definitions allow.

Values are drawn from small pools to produce duplicate, conflicting and dangling keys in every
combination, including in the target tables. Only the constraints the tables guarantee are upheld,
such as unique surrogate keys in target tables.
"""

from __future__ import annotations

import random
from collections.abc import Collection
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loadwright.cadastre.tables import CADASTRE, SOURCES

TABLES = [*CADASTRE.names, *SOURCES]
# The last two values sort in a different order in UTF-8 than in UTF-16.
TEXTS = ["", " ", "a", "A", "a ", "d'O", "é", "é", "x\ny", "～", "\U0001f4a7"]
NAMES = [
    *TEXTS,
    "n" * 60 + "  ",
    "n" * 60 + "\t",
    "n" * 61,
    "\U0001f4a7" * 60,
    " " * 70,
]
ALTITUDES = [
    0.5,
    1.5,
    -2.5,
    32767.4,
    32767.5,
    -32768.5,
    float("nan"),
    float("inf"),
    1e300,
]
FLOWS = [
    "0",
    "0.005",
    "-0.005",
    "-0.004",
    "1.1",
    "9999.995",
    "9999.9949",
    "999999.9999",
]
METRICS = ["flow", "Flow", "flow ", ""]
TIMES = [datetime(2020, 3, 29, 2, 30) + timedelta(microseconds=n) for n in range(7)]


def write_cadastre(
    output_dir: Path, schema_dir: Path, seed: int, empty_tables: Collection[str] = ()
) -> str:
    """Write all tables using the Parquet schemas in `schema_dir`; `empty_tables` get no rows."""
    for name, rows in _CadastreGenerator(seed).tables().items():
        schema = pq.read_schema(schema_dir / f"{name}.parquet")
        table = pa.Table.from_pylist([] if name in empty_tables else rows, schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


class _CadastreGenerator(random.Random):
    # The large keys exceed double precision, so they collide if cast to double.
    datasets = [-1, *range(1, 9)]
    baskets = list(range(7, 22))
    kinds = [21, 30, 31, 32]
    springs = [0, *range(30, 110), 2**62 + 1, 2**62 + 2]
    readings = [*range(100, 900), *range(2**62, 2**62 + 100)]
    numbers = [*TEXTS, *(f"S-{n}" for n in range(70))]

    def tables(self) -> dict[str, list[dict]]:
        target_keys = list(
            zip(self.sample(self.springs, 60), self.sample(self.numbers, 60))
        )
        source_keys = self.sample(target_keys, 25) + [
            (self.maybe(self.springs), self.maybe(self.numbers)) for _ in range(30)
        ]
        hot_keys = [key for key, _ in self.sample(source_keys, 12)] + self.sample(
            self.springs, 2
        )
        hot_keys = [key for key in hot_keys if key is not None]
        return {
            "dataset_registry": [
                self.dataset(key) for key in self.sample(self.datasets, 7)
            ],
            "basket_registry": [
                self.basket(key) for key in self.sample(self.baskets, 13)
            ],
            "spring_kinds": [{"t_id": key, "code": str(key)} for key in self.kinds[:3]],
            "springs": [self.stored_spring(*key_pair) for key_pair in target_keys],
            "readings": [
                {
                    **self.reading(),
                    "t_id": key,
                    "spring": self.choice(hot_keys),
                    "metric": metric,
                }
                for key, metric in zip(self.sample(self.readings, 120), METRICS * 30)
            ],
            "dataset_config": self.entries(self.datasets, self.dataset),
            "basket_config": self.entries(self.baskets, self.basket_entry),
            "spring_mirror": self.with_copies(
                [self.sent_spring(*key_pair) for key_pair in source_keys]
            ),
            "reading_mirror": self.with_copies(
                [self.sent_reading(hot_keys) for _ in range(200)]
            ),
            "spring_patches": self.with_copies(
                [self.patch(n) for n in self.sequence(250)]
            ),
            "reading_feed": self.with_copies(
                [
                    self.message(n, [spring_no for _, spring_no in source_keys[::4]])
                    for n in self.sequence(400)
                ]
            ),
            "catalog_columns": [
                row for schema in TEXTS[:6] for row in self.catalog(schema)
            ],
            "reading_fixes": self.with_copies([self.fix(hot_keys) for _ in range(60)]),
        }

    def maybe(self, values: list, null_probability: float = 0.08):
        return None if self.random() < null_probability else self.choice(values)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 12)
        return self.sample(rows, len(rows))

    def sequence(self, count: int) -> list[int]:
        return self.sample([*range(-50, 500), *range(2**62, 2**62 + 50)], count)

    def entries(self, keys: list[int], make_row) -> list[dict]:
        entry_keys = [
            *self.sample(keys, len(keys) - 2),
            self.choice(keys),
            None,
            None,
            5000,
        ]
        return [
            {**make_row(key), "entry_label": f"entry {n}"}
            for n, key in enumerate(entry_keys)
        ]

    def dataset(self, key: int | None) -> dict:
        return {"t_id": key, "datasetname": self.maybe(TEXTS[:3], 0.3)}

    def basket(self, key: int) -> dict:
        return {
            "t_id": key,
            "dataset": self.maybe(self.datasets),
            "topic": self.choice(TEXTS[:2]),
            "t_ili_tid": self.maybe(TEXTS),
            "attachmentkey": self.choice(TEXTS),
            "domains": self.maybe(TEXTS, 0.5),
        }

    def basket_entry(self, key: int | None) -> dict:
        dataset = self.maybe(self.datasets, 0.4)
        return {"t_id": key, "dataset_t_id": dataset, "topic": self.maybe(TEXTS[:2])}

    def spring(self) -> dict:
        return {
            "t_basket": self.maybe(self.baskets, 0.04),
            "t_ili_tid": self.maybe(TEXTS, 0.4),
            "spring_name": self.maybe(NAMES, 0.4),
            "kind": self.maybe(self.kinds, 0.6),
            "feeds": self.maybe(self.springs),
            "flow_lpm": self.maybe(
                [Decimal(v) for v in ("0", "0.5", "-1", "0.01")], 0.4
            ),
            "altitude_m": self.maybe(ALTITUDES),
            "in_use": self.maybe([True, False], 0.4),
            "geom": self.maybe([b"", b"\x00", b"\x01\xff"], 0.4),
            "uses": self.maybe([[], [None], ["b", "a", "a"]], 0.4),
            "keeper": self.maybe([{}, {"org": "x"}, {"since_year": 0}], 0.4),
            "origin": self.maybe(TEXTS, 0.4),
            "review": self.maybe(TEXTS, 0.4),
            "note": self.maybe([*TEXTS, "long " * 8000], 0.4),
        }

    def stored_spring(self, key: int, spring_no: str) -> dict:
        surveyed_on = self.maybe([date(1900, 1, 1), date(2020, 2, 29)])
        basket = self.choice(self.baskets)
        return self.spring() | dict(
            t_id=key, spring_no=spring_no, t_basket=basket, surveyed_on=surveyed_on
        )

    def sent_spring(self, key: int | None, spring_no: str | None) -> dict:
        flow = self.maybe([Decimal(value) for value in FLOWS])
        surveyed_on = self.maybe(
            [datetime(1969, 12, 31, 23, 59, 59, 999999), *TIMES[:1]]
        )
        return self.spring() | dict(
            t_id=key, spring_no=spring_no, flow_lpm=flow, surveyed_on=surveyed_on
        )

    def reading(self) -> dict:
        return {
            "metric": self.maybe(METRICS),
            "measured_at": self.maybe(TIMES, 0.15),
            "amount": self.maybe(
                [Decimal(v) for v in ("0", "-0.001", "9999999.999")], 0.4
            ),
            "verified": self.maybe([True, False], 0.4),
            "origin": self.maybe([*TEXTS, *map(str, range(60))], 0.2),
            "note": self.maybe([*TEXTS, "long " * 8000], 0.4),
        }

    def sent_reading(self, spring_keys: list[int]) -> dict:
        return self.reading() | dict(
            t_id=self.maybe(self.readings), spring=self.maybe(spring_keys)
        )

    def fix(self, spring_keys: list[int]) -> dict:
        months = [datetime(2020, month, 1) for month in range(1, 7)]
        return self.sent_reading(spring_keys) | {"measured_at": self.maybe(months, 0.3)}

    def sent_at(self) -> datetime:
        return datetime(2024, 1, 1) - timedelta(
            microseconds=self.choice([0, 1, 10**11])
        )

    def patch(self, patch_no: int) -> dict:
        spring_no = self.maybe(self.numbers[:40], 0.03)
        envelope = dict(
            patch_no=patch_no, batch_no=self.randrange(-5, 150), sent_at=self.sent_at()
        )
        return self.spring() | envelope | {"spring_no": spring_no}

    def message(self, message_no: int, spring_numbers: list[str]) -> dict:
        envelope = dict(
            message_no=message_no,
            sent_at=self.sent_at(),
            spring_no=self.maybe(spring_numbers),
        )
        return self.reading() | envelope

    def catalog(self, schema: str) -> list[dict]:
        tables = [*TEXTS, *map(str, range(8))]
        foreign_key_probability = self.uniform(0.2, 0.7)
        return [
            {
                "schema_name": schema,
                "side": side,
                "table_name": table,
                "column_name": column,
                "ordinal": 1,
                "data_type": self.choice(["text", "text", "TEXT"]),
                "is_required": self.random() < 0.5,
                "default_value": self.maybe([""], 0.7),
                "ref_table": self.maybe(tables, 1 - foreign_key_probability),
            }
            for side in ("target", "mirror")
            for table in self.sample(tables, 16)
            for column in self.sample(["", "a", "A", "a ", "é", "É"], 3)
        ]
