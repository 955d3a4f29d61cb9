"""File-store jobs: inventory of a listing and per-folder statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators.stats import folder_stats as _folder_stats
from gatehouse.plans.common import landed

# Path substrings that mark caches, partner drop folders and key folders.
SKIPPED_PATH_PARTS = ("cache", "optimus", "pgp")


def top_level_directory(path="path"):
    """First component after the leading ``/``, spaces kept."""
    return F.element_at(F.split(F.col(path), "/"), 2)


def file_inventory_frame(listing: DataFrame, skip=SKIPPED_PATH_PARTS, path="path", size="size_bytes"
                         ) -> DataFrame:
    """Path, name, extension, bytes, GiB and top-level directory per listed file.

    The extension is the text after the last ``.`` of the name, ignoring
    leading dots (``a.tar.gz`` -> ``gz``, ``.env`` -> empty).
    """
    p = F.col(path)
    keep = F.lit(True)
    for part in skip:
        keep = keep & ~p.contains(part)
    name = F.substring_index(p, "/", -1)
    bare = F.regexp_replace(name, r"^\.+", "")
    ext = F.when(bare.contains("."), F.substring_index(bare, ".", -1)).otherwise(F.lit(""))
    return listing.where(keep).select(
        p.alias("file_path"),
        name.alias("file_name"),
        ext.alias("file_type"),
        F.col(size).alias("file_size_bytes"),
        (F.col(size) / F.lit(1024.0 ** 3)).alias("file_size_gb"),
        top_level_directory(path).alias("top_level_directory"),
    )


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_inventory_frame(landed(spark, data_dir, "file_objects"))


def folder_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    files = landed(spark, data_dir, "file_objects").select(
        top_level_directory().alias("top_level_directory"), "size_bytes")
    return _folder_stats(files)


FILE_INVENTORY_SQL = r"""
SELECT path AS file_path, regexp_extract(path, '[^/]*$') AS file_name,
       CASE WHEN regexp_replace(regexp_extract(path, '[^/]*$'), '^\.+', '') LIKE '%.%'
            THEN regexp_extract(regexp_replace(regexp_extract(path, '[^/]*$'), '^\.+', ''), '[^.]*$') ELSE '' END
            AS file_type,
       size_bytes AS file_size_bytes, size_bytes / 1073741824.0 AS file_size_gb,
       split_part(path, '/', 2) AS top_level_directory
FROM file_objects
WHERE path NOT LIKE '%cache%' AND path NOT LIKE '%optimus%' AND path NOT LIKE '%pgp%'
"""

FOLDER_STATS_SQL = """
SELECT split_part(path, '/', 2) AS top_level_directory, count(*) AS num_files,
       round_even(sum(size_bytes) / 1048576.0, 2) AS total_file_size_mb
FROM file_objects GROUP BY 1
"""
