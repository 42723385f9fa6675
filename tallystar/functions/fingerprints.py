"""Fixed-size hash fingerprints for wide keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def row_fingerprint(df: DataFrame, columns: Sequence[str]) -> Column:
    """Hash ``columns`` into a SHA-256 digest truncated to 16 bytes.

    Shuffles and streaming state can then carry the digest instead of full strings. The hash
    input is unambiguous: a JSON header with every number and the length of every string,
    followed by the strings. As in ``GROUP BY``, nulls equal nulls and -0.0 equals 0.0. The
    probability of any collision among a trillion distinct rows is about one in 10^15.
    """
    dtypes = dict(df.dtypes)
    header_fields, string_cols = [], []
    for position, name in enumerate(columns):
        value = f"`{name}`"
        if dtypes[name] == "string":
            string_cols.append(value)
            value = f"octet_length({value})"
        elif dtypes[name] in ("float", "double"):
            value = f"{value} + 0D"
        header_fields.append(f"'{position}', {value}")
    header = f"to_json(named_struct({', '.join(header_fields)}), map('ignoreNullFields', 'true'))"
    encoded = f"concat_ws('', {', '.join([header, *string_cols])})"
    return expr(f"unhex(substr(sha2({encoded}, 256), 1, 32))")
