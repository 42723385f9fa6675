"""Input table builders for tests. All places, groups and text are synthetic."""

from __future__ import annotations

import csv
import datetime
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallystar.schema import (
    CHANGE_SCHEMA,
    CODE_LISTS,
    DELIVERY_SCHEMA,
    REPORT_SCHEMA,
    SELECTION_SCHEMA,
)

MINOR_DAMAGE_LABEL = "Minor (likely < $1 million)"
CHANGE_LOG_START = datetime.datetime(2022, 2, 1, tzinfo=datetime.UTC)

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
}

# Names that differ only in case, whitespace or Unicode normalization form, plus two that sort
# differently by code point than by UTF-16 code unit.
NAMES = [None, "Unknown", "unknown", "", " Arn", "Arn", "arn"]
NAMES += ["Z\u00e9", "Ze\u0301", "\uff21", "\U0001d400"]
LABELS = [None, "", "Alpha", "Beta", "Gamma", "beta", "Ünknown"]
AMOUNTS = [None, *map(Decimal, ["-99", "0", "0.01", "7.5", "9" * 16 + ".99"])]


def table(
    rows: Sequence[Mapping], column_types: Mapping[str, str] = REPORT_SCHEMA
) -> pa.Table:
    """Build a typed Arrow table, filling columns missing from a row with null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"a int, b string"``."""
    types = dict(column.split() for column in schema.split(", "))
    return spark.createDataFrame(
        table([dict(zip(types, row, strict=True)) for row in rows], types)
    )


def make_report(src_row_id: int | None, **overrides) -> dict:
    """Build a report with a default date and location, then apply ``overrides``."""
    location = {"country_id": 1, "country": "Aland", "region_id": 1}
    return {
        "src_row_id": src_row_id,
        "year": 2001,
        "month": 3,
        "day": 7,
        **location,
        **overrides,
    }


def distinct_reports(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Create one report per mapping, with IDs from 1 and unique summaries to avoid deduplication."""
    rows = [
        make_report(n, **{"summary": f"Case {n}", **v})
        for n, v in enumerate(overrides, start=1)
    ]
    return spark.createDataFrame(table(rows))


def change(
    change_id: int,
    src_row_id: int,
    made: float,
    received: float | None = None,
    **overrides,
):
    """Build an upsert record. ``made`` and ``received`` are hours since ``CHANGE_LOG_START``."""
    hours = {"changed_at": made, "received_at": made if received is None else received}
    timestamps = {
        name: CHANGE_LOG_START + datetime.timedelta(hours=value)
        for name, value in hours.items()
    }
    payload = make_report(src_row_id, **overrides)
    return {"change_id": change_id, "change_type": "upsert", **timestamps} | payload


def to_csv_bytes(
    rows: Sequence[Mapping], line_end: str = "\n", quote_all: bool = False
) -> bytes:
    """Serialize reports as Latin-1 CSV with a header row."""
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    writer = csv.DictWriter(
        buffer, list(REPORT_SCHEMA), lineterminator=line_end, quoting=quoting
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue().encode("latin-1", errors="replace")


def write_tables(
    data_dir: Path, reports=(), changes=(), deliveries=(), selections=()
) -> str:
    """Write the four input tables to ``data_dir`` as Parquet and return its path."""
    tables = {
        "incident_reports": table(reports),
        "incident_changes": table(changes, CHANGE_SCHEMA),
        "incident_csv_files": table(deliveries, DELIVERY_SCHEMA),
        "slicer_selections": table(selections, SELECTION_SCHEMA),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write input tables with low-cardinality values so that ties and conflicts are common."""
    rng = random.Random(seed)
    payloads = [_random_report_fields(rng) for _ in range(320)]
    payloads += [
        {**rng.choice(payloads), **_random_duplicate_overrides(rng)} for _ in range(120)
    ]
    payloads += [payloads[0]] * 200
    ids = rng.sample(range(-500, 2000), len(payloads) - 2) + [2**63 - 1, -(2**63)]
    reports = [
        {**payload, "src_row_id": n} for n, payload in zip(ids, payloads, strict=True)
    ]
    return write_tables(
        data_dir,
        reports,
        _generate_changes(rng, reports),
        _generate_deliveries(rng, reports),
        _selections(rng),
    )


def _random_report_fields(rng: random.Random) -> dict:
    def pick(typical_values, edge_cases):
        return rng.choice(edge_cases if rng.random() < 0.2 else typical_values)

    fields = {
        "year": pick(
            [2020, 2021], [None, 0, 1, 1500, 1900, 1969, 1970, 2022, 9999, 10000]
        ),
        "month": pick([1, 2], [None, 0, 12, 13, -9]),
        "day": pick([1, 2, 28], [None, 0, 29, 30, 31, -(2**31)]),
        "state": rng.choice(NAMES),
        "city": rng.choice(NAMES),
        "group_name": rng.choice(NAMES),
        "latitude": pick(
            [10.0, 10.03, 10.3, -0.5], [None, 0.0, -0.0, 90.0, 91.0, float("nan")]
        ),
        "longitude": pick(
            [20.0, 20.03, 20.3], [None, 0.0, 180.0, -180.0, float("inf")]
        ),
        "summary": rng.choice(
            [None, "", 'A door, a "lock"\r\nand a café.', "N/A", "x\\" * 900]
        ),
        "motive": rng.choice([None, "Unknown", "Not stated"]),
        "weap_detail": rng.choice([None, "", "A stick"]),
        "n_kills": pick([None, 0, 0, 1, 3, 5], [-9, -1, 2**31 - 1]),
        "n_wounded": rng.choice([None, -99, 0, 2, 2**31 - 1]),
        "success": rng.choice([None, 0, 1]),
        "guncertain1": rng.choice([None, 0, 1]),
        "prop_value": rng.choice(AMOUNTS),
    }
    for code_list in CODE_LISTS:
        for position, slot in enumerate(code_list.slots):
            code = rng.choice([None, 0, 1, 1, 2, 2, 3, 4 + position, -1])
            fields[f"{slot}_id"] = code
            is_mislabelled = code is None or rng.random() < 0.01
            fields[slot] = rng.choice(LABELS) if is_mislabelled else LABELS[code]
    if fields["country_id"] in (3, 4):
        fields["n_kills"] = {3: 0, 4: None}[fields["country_id"]]
    if rng.random() < 0.2:
        fields["prop_dam_extent"] = MINOR_DAMAGE_LABEL
    return fields


def _random_duplicate_overrides(rng: random.Random) -> dict:
    """Pick the fields, if any, in which a duplicate report differs from the original."""
    return rng.choice(
        [
            {},
            {"motive": "Second report", "country": "Delta"},
            {"month": 0, "day": 0},
            {"city": "Unknown"},
            {"state": None},
            {"prop_value": Decimal("-9")},
            {"prop_dam_extent": MINOR_DAMAGE_LABEL},
        ]
    )


def _generate_changes(rng: random.Random, reports: list[dict]) -> list[dict]:
    target_ids = (
        [row["src_row_id"] for row in reports[:40]] + [5000, 5001] + [5002] * 25
    )
    changes = []
    for change_id in rng.sample(range(1000), 150):
        made = rng.randrange(0, 24 * 8, 3)
        received = made + rng.choice([-0.5, 0, 0.25, 1, 1.001, 30, 100])
        metadata = change(change_id, rng.choice(target_ids), made, received)
        metadata = {name: metadata[name] for name in list(CHANGE_SCHEMA)[:5]}
        if rng.random() < 0.25:
            changes.append({**metadata, "change_type": "delete"})
        else:
            overrides = rng.choice(
                [{}, {}, {"city": f"New {change_id % 7}"}, {"group_name": "New"}]
            )
            changes.append({**rng.choice(reports), **overrides, **metadata})
    return changes + rng.choices(changes, k=30)


def _generate_deliveries(rng: random.Random, reports: list[dict]) -> list[dict]:
    def generate_records(count):
        ids = [None, *range(40)]
        new_records = [
            {**_random_report_fields(rng), "src_row_id": rng.choice(ids)}
            for _ in range(count)
        ]
        return new_records + new_records[:3] + rng.sample(reports, 5)

    # Include records with invalid numbers or wrong field counts to exercise the quarantine.
    malformed = [
        make_report(1, n_kills="20+"),
        make_report(2, prop_value="$4,000"),
        make_report(3, year="9" * 11),
    ]
    contents = [
        to_csv_bytes(generate_records(40) + malformed) + b"\n1,2,3\n",
        to_csv_bytes(generate_records(30), line_end="\r\n") + b"\r\n" + b"," * 55,
        to_csv_bytes(generate_records(20), quote_all=True).rstrip(b"\n"),
        to_csv_bytes([]),
        b"",
    ]
    return [
        {"file_id": file_id, "file_name": "a/b *.csv", "content": content}
        for file_id, content in enumerate([*contents, contents[0]], start=-1)
    ]


def _selections(rng: random.Random) -> list[dict]:
    """Generate more slicer selections than fit in one 64-bit bitmask."""
    value_pools = {name: LABELS for name in list(SELECTION_SCHEMA)[1:]}
    value_pools |= dict.fromkeys(["states", "cities", "group_names"], NAMES)
    value_pools["years"] = [None, 1969, 1970, 2020, 2021, 2022]

    def generate_filters():
        active_slicers = (name for name in value_pools if rng.random() < 0.2)
        return {
            name: rng.choices(value_pools[name], k=rng.randrange(4))
            for name in active_slicers
        }

    return [
        {"selection_id": n, **generate_filters()}
        for n in rng.sample(range(-50, 10**6), 150)
    ]
