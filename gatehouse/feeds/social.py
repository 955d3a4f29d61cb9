"""Social analytics vendor: daily audience, asset, engagement and scene reports.

Each report is exploded along its record path with the ancestor fields
carried (``mediums.channels`` carries ``day`` and ``mediums_medium``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.nested import explode_path, flatten
from gatehouse.operators.pages import answered_pages, distinct_pages, parsed_pages, usable_pages

AUDIENCES_FEED = "social.audiences"
AUDIENCES_BODY = ("day string, mediums array<struct<medium: string, channels: array<struct<channel_id: string, "
                  "followers: bigint, followers_gained: bigint, name: string>>>>")

ENGAGEMENT_FEED = "social.engagement"


def audience_channels(pages: DataFrame) -> DataFrame:
    """One row per channel of each medium of each daily page; empty channel lists give no row."""
    parsed = parsed_pages(answered_pages(distinct_pages(pages), AUDIENCES_FEED), AUDIENCES_BODY, name="b")
    out = explode_path(parsed.select("b"), "b", ["mediums", "channels"])
    return out.select("channel_id", "followers", "followers_gained", "name", "day", "mediums_medium")


def report_rows(pages: DataFrame, feed: str, body_schema: str, path: list[str], flatten_sep: str = "_"
                ) -> DataFrame:
    """Generic report explode: rows at the end of ``path`` with ancestors carried, then flattened."""
    p = usable_pages(distinct_pages(pages), feed)
    parsed = p.select("request_key", F.from_json("body", body_schema).alias("b"))
    return flatten(explode_path(parsed, "b", path), sep=flatten_sep)


# Record paths of the other daily reports and the fields they carry.
ENGAGEMENT_BODY = ("end_date string, by_day array<struct<game_day: string, by_medium: array<struct<medium: string, "
                   "engagements: bigint, impressions: bigint, posts: bigint>>>>")


def engagement_rows(pages: DataFrame) -> DataFrame:
    return report_rows(pages, ENGAGEMENT_FEED, ENGAGEMENT_BODY, ["by_day", "by_medium"])
