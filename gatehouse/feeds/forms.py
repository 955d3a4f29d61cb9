"""Online forms vendor: submissions per form (``{total, pages, submissions: [...]}``).

Answers sit in an open ``data`` object keyed by field id, so they are read
as a map and stated in long form; widening is a pivot over the field ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.clean import to_wall_clock
from gatehouse.operators.contracts import Contract
from gatehouse.operators.pages import answered_pages, distinct_pages, parsed_pages

FEED = "forms.submissions"
BODY = ("total bigint, pages bigint, submissions array<struct<id: string, form: string, timestamp: string, "
        "remote_addr: string, data: map<string, struct<field: string, value: string>>>>")

ANSWERS = Contract.of("submission_id string, form_id string, submitted_at timestamp_ntz, field_id string, "
                      "field string, value string", not_null=("submission_id", "form_id", "field_id"))


def answers(pages: DataFrame) -> DataFrame:
    """One row per answer: submission, its form (from the request key), time, field id, field, value."""
    p = parsed_pages(answered_pages(distinct_pages(pages), FEED), BODY)
    subs = p.select(F.substring_index("request_key", "|", 1).alias("form_id"),
                    F.posexplode_outer("parsed.submissions").alias("pos", "s")).where(F.col("pos").isNotNull())
    long = subs.select(
        F.col("s.id").alias("submission_id"), "form_id",
        to_wall_clock(F.col("s.timestamp")).alias("submitted_at"),
        F.explode(F.col("s.data")).alias("field_id", "answer"),
    )
    return long.select("submission_id", "form_id", "submitted_at", "field_id",
                       F.col("answer.field").alias("field"), F.col("answer.value").alias("value"))


def answers_wide(long: DataFrame) -> DataFrame:
    """One row per submission with one column per field id seen in any submission.

    The field ids are found with a distributed ``distinct`` (Spark's pivot
    value discovery), bounded by ``spark.sql.pivotMaxValues``.
    """
    return (long.groupBy("submission_id", "form_id", "submitted_at")
            .pivot("field_id").agg(F.first("value", ignorenulls=True)))
