"""Stream deduplication."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Emit one row per ``key``, however late duplicates arrive. Only keys are stored in state."""
    return deduplicate_within_batches(stream_df, key).dropDuplicates([key])


def deduplicate_within_batches(stream_df: DataFrame, key: str) -> DataFrame:
    """Drop duplicates within each Arrow batch, before the shuffle.

    Unlike its batch form, streaming ``dropDuplicates`` has no map-side aggregation, so every
    duplicate of a hot key would otherwise be shuffled to one task. Only the keys are sent to the
    Python worker; the rows stay in the JVM.
    """

    @arrow_udf("boolean")
    def is_first(keys: pa.Array) -> pa.Array:
        mask = np.zeros(len(keys), bool)
        mask[pc.index_in(pc.unique(keys), keys)] = True
        return pa.array(mask)

    return stream_df.filter(is_first.asNondeterministic()(key))
