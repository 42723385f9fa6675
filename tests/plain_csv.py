"""Pure-Python reference implementation of the CSV parsing rules, for checking the Spark reader."""

from __future__ import annotations

import csv
import io
import math
import re
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq


def deliveries(data_dir: str) -> list[dict]:
    """Read the CSV deliveries table as a list of dicts."""
    return pq.read_table(Path(data_dir, "incident_csv_files.parquet")).to_pylist()


def classify_field(field: str | None) -> str:
    """Classify a raw CSV field as ``missing``, ``whole``, ``fraction`` or ``text``."""
    if field is None:
        return "missing"
    if re.fullmatch(r"[+-]?[0-9]+", field) and -(2**63) <= int(field) < 2**63:
        return "whole"
    try:
        float(field)
    except ValueError:
        return "text"
    return "fraction" if set(field) <= set("0123456789+-.eE") else "text"


def _convert(field: str | None, dtype: str):
    if field is None or dtype == "string":
        return field
    inferred_type = classify_field(field)
    if inferred_type == "whole" and (
        dtype == "bigint" or dtype == "int" and -(2**31) <= int(field) < 2**31
    ):
        return int(field)
    if inferred_type != "text" and dtype == "double" and math.isfinite(float(field)):
        return float(field)
    if inferred_type != "text" and dtype.startswith("decimal"):
        amount = Decimal(field)
        if abs(amount) < 10**16 and amount == amount.quantize(Decimal("0.01")):
            return amount.quantize(Decimal("0.01"))
    raise ValueError(field)
