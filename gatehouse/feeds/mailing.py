"""Mailing-list vendor: member pages (``{total_items, members: [...]}``) read by offset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.nested import flatten
from gatehouse.operators.pages import answered_pages, distinct_pages, records

MEMBERS_FEED = "mailing.members"
MEMBERS_BODY = ("total_items bigint, members array<struct<id: string, email_address: string, status: string, "
                "merge_fields: struct<FNAME: string, LNAME: string, PHONE: string>>>")


def members(pages: DataFrame, feed: str = MEMBERS_FEED) -> DataFrame:
    """One row per list member across all pages, nested objects flattened with ``_``."""
    recs = records(answered_pages(distinct_pages(pages), feed), MEMBERS_BODY, "members", carry=())
    return flatten(recs, sep="_")
