"""Landing and enrichment jobs: paged and chained scans, model calls and batch delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.feeds import access
from gatehouse.feeds.ticketing import SALES_FEED
from gatehouse.operators import delivery, enrich
from gatehouse.operators.chains import chain_pages
from gatehouse.operators.pages import body_is_json
from gatehouse.plans import exports, offline
from gatehouse.plans.common import landed


def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-land every access-control page of the landed attendance requests.

    A usable first page tells how many pages its request has.  Among several
    landed answers the earliest usable one wins, and the earliest failure only
    where no fetch succeeded; a page that was never landed has status 404.
    """
    pages = landed(spark, data_dir, "raw_pages").where(F.col("feed") == access.FEED)
    count = F.when((F.col("page_no") == 1) & (F.col("status") == 200),
                   F.get_json_object("body", "$.statistics.numberOfPages").try_cast("int"))
    usable = F.coalesce((F.col("status") == 200) & body_is_json(), F.lit(False))
    wanted = pages.groupBy("request_key").agg(F.greatest(F.max(count), F.lit(1)).alias("n")).select(
        "request_key", F.explode(F.sequence(F.lit(1), "n")).alias("page_no"))
    answers = pages.groupBy("request_key", "page_no").agg(
        F.min_by(F.struct(*pages.columns), F.struct(~usable, "fetched_at", "status", "body")).alias("page"))
    own = {"feed": F.lit(access.FEED), "request_key": F.col("request_key"), "page_no": F.col("page_no"),
           "status": F.when(F.col("page").isNull(), 404).otherwise(F.col("page.status"))}
    return wanted.join(answers, ["request_key", "page_no"], "left").select(
        *[own.get(c, F.col(f"page.{c}")).alias(c) for c in pages.columns])


def chained_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-land every ticketing sales chain, one for each landed start page."""
    return chain_pages(landed(spark, data_dir, "raw_pages"), SALES_FEED)


def game_prompts(schedule: DataFrame) -> DataFrame:
    return schedule.where(F.col("full_opponent").isNotNull()).select(F.concat(
        F.lit("Write one upbeat sentence inviting fans to the game against "), F.trim("full_opponent"),
        F.lit(" on "), F.date_format("event_datetime", "yyyy-MM-dd"), F.lit(".")).alias("prompt"))


def generate_text(spark: SparkSession, data_dir: str, model=offline.template_text_model) -> DataFrame:
    """One promotional sentence per distinct game prompt (the offline model unless one is given)."""
    return enrich.generate_text(game_prompts(landed(spark, data_dir, "game_schedule")), model, first_delay=0.5)


def model_scores(spark: SparkSession, data_dir: str, model=offline.keyword_classifier) -> DataFrame:
    """Labels and scores per distinct bulk-load error message."""
    errors = landed(spark, data_dir, "ingest_results").select("error").where(F.col("error").isNotNull())
    return enrich.model_scores(errors, "error", model, first_delay=0.5)


def deliver_batches(spark: SparkSession, data_dir: str, sender=offline.dry_run_sender) -> DataFrame:
    """Member batches of the contacts sent to the app API, one receipt per batch."""
    return delivery.deliver(exports.member_payloads(spark, data_dir), sender)


GENERATE_TEXT_PROMPTS_SQL = """
SELECT DISTINCT 'Write one upbeat sentence inviting fans to the game against ' || trim(full_opponent) || ' on '
       || strftime(event_datetime, '%Y-%m-%d') || '.' AS prompt
FROM game_schedule WHERE full_opponent IS NOT NULL
"""
