"""Landing HTTP responses as ``raw_pages`` rows, in parallel on the executors.

The transport is a caller-supplied function, so no HTTP code lives here:
``transport(feed, request_key, page) -> (status, headers, body, elapsed_s)``
where ``page`` is a page number (paged scans) or ``None`` (chained scans,
whose request key is the cursor or link to fetch).  Every response becomes
one landed row; parsing is done later by the feed presets.

* :func:`paged_scan` - one first call per request learns the page count,
  then every other page is fetched as its own row of work, spread over
  the cluster.
* :func:`chained_scan` - pages that name their successor (cursor, next
  link, end flag) are followed serially within a chain and in parallel
  across chains, until a stop rule fires.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.tables import materialize

RAW_PAGES = ("feed string, request_key string, page_no int, status int, headers map<string,string>, "
             "body string, elapsed_s double, fetched_at timestamp")
_COLS = ["feed", "request_key", "page_no", "status", "headers", "body", "elapsed_s", "fetched_at"]


def _row(feed, key, page_no, answer):
    status, headers, body, elapsed = answer
    return (feed, key, int(page_no), None if status is None else int(status), dict(headers or {}), body,
            float(elapsed or 0.0), datetime.now(timezone.utc))


def _frame(rows):
    return pd.DataFrame(rows, columns=_COLS).astype({"page_no": "int32", "status": "Int32"})


def paged_scan(requests: DataFrame, transport: Callable, count: Callable[[str], int | None],
               pages_per_task: int = 8) -> DataFrame:
    """Land every page of every request (``feed``, ``request_key`` rows).

    ``count(body)`` reads the page count from the first page (None or an
    unparseable body means one page).  Pages after the first are exploded
    into rows and repartitioned, so a request with many pages is fetched by
    many tasks.
    """
    def first_pages(batches):
        for pdf in batches:
            rows = []
            for feed, key in zip(pdf["feed"], pdf["request_key"]):
                ans = transport(feed, key, 1)
                try:
                    n = count(ans[2]) if ans[0] == 200 and ans[2] is not None else None
                except Exception:
                    n = None
                rows.append(_row(feed, key, 1, ans) + (int(n or 1),))
            yield pd.DataFrame(rows, columns=_COLS + ["pages"]).astype({"page_no": "int32", "status": "Int32"})

    # Written once: a rerun task must not call the vendor again for pages already landed.
    first = materialize(requests.select("feed", "request_key").mapInPandas(first_pages, RAW_PAGES + ", pages int"),
                        "first-pages")
    rest = (first.where(F.col("pages") > 1)
            .select("feed", "request_key", F.explode(F.sequence(F.lit(2), F.col("pages"))).alias("page_no")))
    n_rest = max(1, rest.count() // pages_per_task)
    rest = rest.repartition(n_rest)

    def other_pages(batches):
        for pdf in batches:
            yield _frame([_row(f, k, p, transport(f, k, int(p)))
                          for f, k, p in zip(pdf["feed"], pdf["request_key"], pdf["page_no"])])

    return first.drop("pages").unionByName(materialize(rest.mapInPandas(other_pages, RAW_PAGES), "pages"))


def chained_scan(starts: DataFrame, transport: Callable, next_key: Callable[[int, dict, str | None], str | None],
                 max_pages: int | None = None) -> DataFrame:
    """Follow each chain from its start row (``feed``, ``request_key``) until ``next_key`` returns None.

    ``next_key(status, headers, body)`` applies the stop rule (non-200
    status, end flag, empty or short page, missing cursor) and returns the
    next request key.  A key already fetched in the chain stops it too.
    Chains run in parallel across tasks; within a chain pages are serial.
    """
    def follow(batches):
        for pdf in batches:
            rows = []
            for feed, key in zip(pdf["feed"], pdf["request_key"]):
                seen, page = set(), 1
                while key is not None and key not in seen:
                    seen.add(key)
                    ans = transport(feed, key, None)
                    rows.append(_row(feed, key, page, ans))
                    if max_pages is not None and page >= max_pages:
                        break
                    try:
                        key = next_key(ans[0], ans[1] or {}, ans[2])
                    except Exception:
                        key = None
                    page += 1
            yield _frame(rows)

    return materialize(starts.select("feed", "request_key").mapInPandas(follow, RAW_PAGES), "pages")


def json_cursor_rule(cursor_field: str = "cursor", more_field: str | None = "has_more"):
    """Stop rule for cursor pagination: 200, ``more_field`` true and a non-empty cursor."""
    import json

    def rule(status, headers, body):
        if status != 200 or body is None:
            return None
        doc = json.loads(body)
        if more_field is not None and not doc.get(more_field):
            return None
        return doc.get(cursor_field) or None

    return rule


def request_grid(dates: DataFrame, date_col: str, values, value_name: str, feed: str) -> DataFrame:
    """One request per date and value: ``request_key`` is ``yyyy-MM-dd|value``."""
    grid = dates.select(F.col(date_col), F.explode(F.array(*[F.lit(v) for v in values])).alias(value_name))
    return grid.select(F.lit(feed).alias("feed"), date_col, value_name,
                       F.concat(F.date_format(date_col, "yyyy-MM-dd"), F.lit("|"), F.col(value_name))
                       .alias("request_key"))
