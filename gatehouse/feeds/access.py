"""Access-control vendor: turnstile scan pages (``{statistics, data: [...]}``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.clean import digits_or_sentinel, to_wall_clock
from gatehouse.functions.clock import http_date_wall_clock
from gatehouse.operators.contracts import Contract
from gatehouse.operators.pages import answered_pages, distinct_pages, explode_records, parsed_pages, usable_pages

FEED = "access.attendance"

BODY = ("statistics struct<numberOfPages: int>, data array<struct<fbMemberID: string, accountID: string, "
        "seat: string, section: string, gate: string, scanTime: string, eventCode: string, scanResult: string>>")

SCANS = Contract.of(
    "request_key string, fbMemberID string, accountID string, seat string, section string, gate string, "
    "scanTime timestamp_ntz, eventCode string, scanResult string, response_datetime timestamp_ntz",
    not_null=("request_key", "fbMemberID", "accountID", "seat"),
)

# Local zone of the venue, used for the vendor's HTTP response time.
VENUE_ZONE = "America/New_York"


def scans(pages: DataFrame, zone: str = VENUE_ZONE) -> DataFrame:
    """Typed scan rows with sanitized ids and the request's first response time.

    ``response_datetime`` is the ``Date`` header of the request's usable page
    with the smallest ``page_no`` (then earliest ``fetched_at``): one small
    row per request, joined to the request's pages.
    """
    first = F.min_by(F.try_element_at("headers", F.lit("Date")), F.struct("page_no", "fetched_at"))
    answered = usable_pages(pages, FEED).groupBy("request_key").agg(
        http_date_wall_clock(first, zone).alias("response_datetime"))
    p = parsed_pages(answered_pages(distinct_pages(pages), FEED), BODY).join(answered, "request_key")
    recs = explode_records(p, "data", carry=("request_key", "response_datetime"))
    return recs.select(
        "request_key",
        digits_or_sentinel("fbMemberID").alias("fbMemberID"),
        digits_or_sentinel("accountID").alias("accountID"),
        digits_or_sentinel("seat").alias("seat"),
        "section", "gate",
        to_wall_clock("scanTime").alias("scanTime"),
        "eventCode", "scanResult", "response_datetime",
    )


TICKETS_FEED = "access.tickets"
TICKET = ("ticketID string, eventCode string, fbMemberID string, section string, seat string, ticketType string")
SCANNED_BY = ["eventCode", "fbMemberID", "section", "seat"]


def tickets(pages: DataFrame) -> DataFrame:
    """Tickets of known events as sent, identical ones once."""
    found = explode_records(parsed_pages(answered_pages(pages, TICKETS_FEED), f"data array<struct<{TICKET}>>"), "data", carry=())
    return found.where(F.col("eventCode").isNotNull()).distinct()


def no_shows(tickets: DataFrame, scan_pages: DataFrame) -> DataFrame:
    """Tickets per event and type: how many there are, were scanned as valid, and never were.

    Scans are reduced to one row per event, member, section and seat, so that
    several scans of a ticket neither repeat it nor gather an event in one task.
    """
    scanned = explode_records(parsed_pages(answered_pages(scan_pages, FEED), BODY), "data", carry=()).where(
        (F.col("scanResult") == "valid") & F.col("fbMemberID").rlike(r"^[0-9]+\z"))
    used = scanned.select(*SCANNED_BY).distinct().withColumn("used", F.lit(1))
    return (tickets.join(used, SCANNED_BY, "left")
            .groupBy(F.col("eventCode").alias("event_code"), F.col("ticketType").alias("ticket_type"))
            .agg(F.count(F.lit(1)).alias("tickets"), F.count("used").alias("used"))
            .withColumn("no_shows", F.col("tickets") - F.col("used")))
