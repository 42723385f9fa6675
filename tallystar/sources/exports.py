"""Plain Parquet exports at stable paths, for tools that cannot read the warehouse."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallystar.concurrency import map_concurrently
from tallystar.sources.folders import Folder

# Hidden directory next to an export that holds its previous and incomplete versions. Nothing reads
# them, so a retention job may empty it whenever no export is running.
VERSIONS_DIR = "_versions"

_EXPORT_MARKER = "_EXPORTED"


def create_zstd_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for persistent tables. Zstandard compresses text far better than Snappy."""
    return df.write.option("compression", "zstd")


def export_tables(
    spark: SparkSession,
    output_dir: str,
    name: str,
    writers: Mapping[str, DataFrameWriter],
) -> dict[str, str]:
    """Write each table to ``<output_dir>/<name>/<table>`` and return the paths by table name.

    All tables are staged first, then swapped in together with two renames. The previous export is
    archived under ``VERSIONS_DIR``. Raises ``FileExistsError`` if the target directory exists but
    is not an export. Nothing else in ``output_dir`` is modified.
    """
    output_folder = Folder(spark, output_dir)
    if name in output_folder and f"{name}/{_EXPORT_MARKER}" not in output_folder:
        raise FileExistsError(
            f"{posixpath.join(output_dir, name)} exists and is not an export."
        )
    staging_name = f"{VERSIONS_DIR}/{name}-{uuid.uuid4().hex}"
    staging_dir = posixpath.join(output_dir, staging_name)
    map_concurrently(
        spark, lambda table: writers[table].parquet(f"{staging_dir}/{table}"), writers
    )
    Folder(spark, staging_dir).add_text(_EXPORT_MARKER, "\n".join(writers))

    if name in output_folder:
        output_folder.rename(name, f"{staging_name}-replaced")
    output_folder.rename(staging_name, name)
    return {table: posixpath.join(output_dir, name, table) for table in writers}
