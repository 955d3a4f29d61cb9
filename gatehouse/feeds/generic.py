"""Open record schemas, and daily reports exploded along a record path.

Where no record schema is declared it is inferred over **all** records with
``schema_of_variant_agg`` (one aggregate; only the schema text reaches the
driver), with leaves read as text so that no value disappears before a
contract types it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gatehouse.functions.nested import explode_path
from gatehouse.operators.pages import answered_pages, distinct_pages, parsed_pages

_LEAF = re.compile(r"(?<![\w`])(VARIANT|STRING|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|BOOLEAN|DATE|"
                   r"TIMESTAMP_NTZ|TIMESTAMP|BINARY|DECIMAL\(\d+,\s*\d+\))(?!\s*:)")


def variant_schema_ddl(schema: str, leaves_as_text: bool = True) -> str:
    """``OBJECT<a: BIGINT, b: ARRAY<STRING>>`` -> ``STRUCT<a: STRING, b: ARRAY<STRING>>``."""
    ddl = schema.replace("OBJECT<", "STRUCT<")
    return _LEAF.sub("STRING", ddl) if leaves_as_text else ddl.replace("VARIANT", "STRING")


@dataclass(frozen=True)
class ReportPreset:
    """A daily report exploded along a record path with ancestor fields carried."""

    feed: str
    body: str
    path: tuple[str, ...]
    sep: str = "_"

    def load(self, pages: DataFrame) -> DataFrame:
        parsed = parsed_pages(answered_pages(distinct_pages(pages), self.feed), self.body, name="b")
        rows = explode_path(parsed.select("request_key", "b"), "b", list(self.path), sep=self.sep)
        return rows.drop("_corrupt_record")


# Social analytics reports: record path and the fields the vendor nests around it.
SOCIAL_ENGAGEMENT = ReportPreset(
    "social.engagement",
    "start_date string, end_date string, by_day array<struct<day: string, game_day: boolean, by_medium: "
    "array<struct<medium: string, posts: bigint, engagements: bigint, impressions: bigint>>>>",
    ("by_day", "by_medium"))
SOCIAL_ASSETS = ReportPreset(
    "social.assets",
    "entity_id bigint, start_date string, end_date string, entity struct<entity_name: string, "
    "by_asset: array<struct<asset_id: bigint, asset_name: string, posts: bigint, media_value: double>>>",
    ("entity", "by_asset"))
SOCIAL_SCENES = ReportPreset(
    "social.scenes",
    "end_date string, post_branding string, entity struct<id: string, scenes: array<struct<scene: string, "
    "value: double, seconds: double>>>",
    ("entity", "scenes"))
