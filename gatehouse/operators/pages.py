"""Landed HTTP pages (``raw_pages``): de-duplication, usability, failures and records.

Fetching and parsing are separate jobs: sources land one row per response
(``feed, request_key, page_no, status, headers, body, elapsed_s,
fetched_at``) and these operators turn the landed rows into records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_COLUMNS = ("feed", "request_key", "page_no", "status", "headers", "body", "elapsed_s", "fetched_at")


def body_is_json(body: Column | None = None) -> Column:
    """True when the body is present and parses as JSON (a truncated body does not).

    The text is only read through: bodies of any size count, and so do objects that repeat a key.
    """
    b = F.col("body") if body is None else body
    return F.json_object_keys(b).isNotNull() | F.json_array_length(b).isNotNull() | F.get_json_object(b, "$").isNotNull()


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Exactly repeated rows counted once.

    Maps cannot be compared by Spark's set operators, so headers are compared
    through their sorted entries; the original map is kept.
    """
    if "headers" not in pages.columns:
        return pages.dropDuplicates()
    others = [c for c in pages.columns if c != "headers"]
    return (pages.withColumn("__hdr", F.array_sort(F.map_entries("headers")))
            .dropDuplicates(others + ["__hdr"]).drop("__hdr"))


def usable_pages(pages: DataFrame, feed: str | None = None) -> DataFrame:
    """Pages with status 200 whose body parses as JSON (optionally of one feed)."""
    cond = (F.col("status") == 200) & body_is_json()
    if feed is not None:
        cond = (F.col("feed") == feed) & cond
    return pages.where(cond)


def page_failures(pages: DataFrame, feed: str | None = None) -> DataFrame:
    """Pages carrying no usable records because the request failed.

    ``reason`` is ``http_error`` for a non-200 status, else ``unparseable``
    for a null or non-JSON body.  An answer with an empty record list is
    *not* a failure: it is a page with no data.
    """
    p = pages if feed is None else pages.where(F.col("feed") == feed)
    reason = (F.when(F.col("status") != 200, F.lit("http_error"))
              .when(~body_is_json(), F.lit("unparseable")))
    return (distinct_pages(p)
            .select("feed", "request_key", "page_no", "status", "fetched_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def empty_answers(pages: DataFrame, feed: str, record_path: str) -> DataFrame:
    """Usable pages whose record list is empty or null: answers with no data."""
    arr = F.get_json_object(F.col("body"), f"$.{record_path}")
    n = F.json_array_length(arr)
    return usable_pages(distinct_pages(pages), feed).where(arr.isNull() | (n == 0)).select(
        "feed", "request_key", "page_no", "status", "fetched_at")


CORRUPT = "_corrupt_record"


def answered_pages(pages: DataFrame, feed: str | None = None) -> DataFrame:
    """Pages with status 200 and a body (JSON validity is checked when the body is parsed)."""
    cond = (F.col("status") == 200) & F.col("body").isNotNull()
    if feed is not None:
        cond = (F.col("feed") == feed) & cond
    return pages.where(cond)


def parsed_pages(pages: DataFrame, body_schema: str, name: str = "parsed") -> DataFrame:
    """Pages whose body parses as a JSON object, with the parsed body as struct column ``name``.

    The body is parsed once: ``from_json`` with a corrupt-record field both
    types the body and points out bodies that need a second look.  A value of
    another type than declared becomes null and costs nothing else; only
    bodies that are not JSON are left out.
    """
    parsed = pages.withColumn(name, F.from_json("body", f"{body_schema}, {CORRUPT} string",
                                                 {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}))
    return parsed.where(F.col(name).isNotNull() & (F.col(f"{name}.{CORRUPT}").isNull() | body_is_json()))


def explode_records(parsed: DataFrame, path: str, carry, name: str = "parsed") -> DataFrame:
    """One row per element of the array at ``path`` of the parsed body; page columns carried.

    ``posexplode_outer`` plus a filter is used instead of ``inline`` so the
    optimizer does not re-evaluate the JSON parse in an inferred filter.
    """
    exploded = parsed.select(*carry, F.posexplode_outer(F.col(f"{name}.{path}")).alias("__pos", "__rec"))
    return exploded.where(F.col("__pos").isNotNull()).select(*carry, "__rec.*")


def records(pages: DataFrame, body_schema: str, path: str, carry=("feed", "request_key", "page_no", "fetched_at"),
            ) -> DataFrame:
    """One row per element of the array at ``path`` inside each parsed body.

    ``body_schema`` is the DDL of the body (a struct); ``path`` is a dotted
    path to an array of structs.  Page columns in ``carry`` are repeated on
    each record; bodies that do not parse, and pages without the array,
    give no rows.
    """
    return explode_records(parsed_pages(pages, body_schema), path, carry)


def latest_records(pages: DataFrame, feed: str, element: str, key: str, path: str = "data", around: str = "{}",
                   carry=()) -> DataFrame:
    """The last record of each non-null ``key`` in a feed: by fetch time, then page number, then place in the body.

    ``element`` is the DDL of a record and ``path`` the dotted path of the
    record list; ``around`` wraps the list's type into that of the body where
    the path has several steps.  Page columns in ``carry`` are kept.
    """
    body = f"{path.split('.')[0]} {around.format(f'array<struct<{element}>>')}"
    parsed = parsed_pages(answered_pages(pages, feed), body)
    placed = parsed.select(*carry, "fetched_at", "page_no", F.posexplode_outer(F.col(f"parsed.{path}")).alias("__pos", "__rec"))
    place = F.struct("fetched_at", "page_no", "__pos")
    last = (placed.where(F.col(f"__rec.{key}").isNotNull()).groupBy(F.col(f"__rec.{key}").alias("__key"))
            .agg(F.max_by(F.struct(*carry, "__rec"), place).alias("__last")))
    return last.select(*[f"__last.{c}" for c in carry], "__last.__rec.*")
