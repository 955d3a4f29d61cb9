"""Follow cursor chains through landed pages, one chain per start page.

Each request key names one page (the earliest fetched when several
differ), and each page points at most at one next page (its cursor), so the
pages form a functional graph.  Chains are resolved by pointer jumping: in
every round each page learns the page twice as far ahead (or the end of its
chain) and the distance to it, so a chain of length L is resolved in about
log2(L) rounds of one self-join each, all chains in parallel.

A cursor that leads back into its own chain (a cycle) stops the chain
before the repeat.  Chains that reach a cycle are rare; they are walked
with a frontier join that carries the keys seen so far.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.pages import body_is_json, usable_pages
from gatehouse.operators.tables import materialize

CHECKPOINT_EVERY = 4


def _pages(pages: DataFrame, feed: str, cursor_path: str, more_path: str) -> DataFrame:
    return (usable_pages(pages, feed)
            .groupBy("request_key", "body").agg(F.min("fetched_at").alias("fetched_at"))
            .select("request_key", "fetched_at",
                    F.get_json_object("body", cursor_path).alias("cursor"),
                    F.get_json_object("body", more_path).alias("more")))


def _nodes(p: DataFrame) -> DataFrame:
    """One row per request key: the cursor and has-more flag of its earliest page."""
    return (p.groupBy("request_key")
            .agg(F.min_by(F.struct("cursor", "more"), "fetched_at").alias("n"))
            .select(F.col("request_key").alias("key"), F.col("n.cursor").alias("cursor"),
                    F.col("n.more").alias("more")))


def _goes_on() -> Column:
    """Only a has-more flag of false ends a chain; a missing flag does not."""
    return F.coalesce(F.col("more") != "false", F.lit(True))


def _jump_table(nodes: DataFrame, start_key: str) -> DataFrame:
    """``key -> (far, dist)``: the end of the chain from ``key`` (or, for cycles, an unfinished jump)."""
    keys = nodes.select(F.col("key").alias("nxt"))
    follows = _goes_on() & F.col("cursor").isNotNull() & (F.col("cursor") != start_key)
    succ = (nodes.join(keys, (F.col("cursor") == F.col("nxt")) & follows, "left")
            .select("key", F.col("nxt")))
    state = succ.select("key", F.coalesce("nxt", "key").alias("far"),
                        F.when(F.col("nxt").isNotNull(), 1).otherwise(0).cast("bigint").alias("dist"),
                        F.col("nxt").isNull().alias("done"))
    state = materialize(state, "chain-jumps")
    # After r rounds an unfinished node has jumped 2**r pages; past the node count it must be on a cycle.
    max_rounds = max(1, math.ceil(math.log2(nodes.count() + 1)) + 1)
    for rounds in range(1, max_rounds + 1):
        other = state.select(F.col("key").alias("k2"), F.col("far").alias("far2"), F.col("dist").alias("dist2"),
                             F.col("done").alias("done2"))
        stepped = state.join(other, F.col("far") == F.col("k2"), "left")
        state = stepped.select(
            "key",
            F.when(F.col("done"), F.col("far")).otherwise(F.col("far2")).alias("far"),
            F.when(F.col("done"), F.col("dist")).otherwise(F.col("dist") + F.col("dist2")).alias("dist"),
            (F.col("done") | F.coalesce(F.col("done2"), F.lit(True))).alias("done"),
        )
        # The state is joined with itself, so its plan would double every round: cut it each time.
        state = materialize(state, "chain-jumps")
        if state.where(~F.col("done")).isEmpty():
            break
    return state


def _walk(state: DataFrame, nodes: DataFrame) -> DataFrame:
    """Frontier walk with the keys seen so far, for chains that reach a cycle."""
    nxt = nodes.select(F.col("key").alias("next_key"), F.col("cursor").alias("next_cursor"),
                       F.col("more").alias("next_more"))
    finished = None
    rounds = 0
    while True:
        go = _goes_on() & F.col("cursor").isNotNull() & ~F.array_contains("seen", F.col("cursor"))
        stepped = state.where(go).join(nxt, F.col("cursor") == F.col("next_key"), "left")
        stop_here = state.where(~F.coalesce(go, F.lit(False))).unionByName(
            stepped.where(F.col("next_key").isNull()).drop("next_key", "next_cursor", "next_more"))
        finished = stop_here if finished is None else finished.unionByName(stop_here)
        state = stepped.where(F.col("next_key").isNotNull()).select(
            "start_fetched_at", (F.col("pages") + 1).alias("pages"), F.col("next_key").alias("last_cursor"),
            F.col("next_cursor").alias("cursor"), F.col("next_more").alias("more"),
            F.array_append("seen", F.col("next_key")).alias("seen"))
        rounds += 1
        if rounds % CHECKPOINT_EVERY == 0:
            state = materialize(state, "chain-walk")
            finished = materialize(finished, "chain-done")
        if state.isEmpty():
            return finished


def cursor_chains(pages: DataFrame, feed: str, start_key: str = "start", cursor_path: str = "$.cursor",
                  more_path: str = "$.has_more") -> DataFrame:
    """``(start_fetched_at, pages, last_cursor, complete)`` per start page.

    Pages equal in request key and body count once.  The next page is the
    one whose request key equals the current body's cursor (earliest fetch
    when several differ).  A chain stops when ``has_more`` is false, the
    cursor is null, no next page exists or a request key would repeat.
    ``complete`` is true only when the last page's ``has_more`` is false.
    """
    p = materialize(_pages(pages, feed, cursor_path, more_path), "chain-pages")
    nodes = materialize(_nodes(p), "chain-nodes")
    jumps = _jump_table(nodes, start_key)
    starts = p.where(F.col("request_key") == start_key).select(
        F.col("fetched_at").alias("start_fetched_at"), "cursor", "more")
    follows = _goes_on() & F.col("cursor").isNotNull() & (F.col("cursor") != start_key)
    first = starts.join(jumps.withColumnRenamed("key", "first"), (F.col("cursor") == F.col("first")) & follows,
                        "left")
    ends = nodes.select(F.col("key").alias("far"), F.col("more").alias("far_more"))
    resolved = first.join(ends, "far", "left")
    one_page = resolved.where(F.col("first").isNull()).select(
        "start_fetched_at", F.lit(1).cast("bigint").alias("pages"), F.lit(start_key).alias("last_cursor"),
        F.coalesce(F.col("more") == "false", F.lit(False)).alias("complete"))
    ended = resolved.where(F.col("first").isNotNull() & F.col("done")).select(
        "start_fetched_at", (F.col("dist") + 2).alias("pages"), F.col("far").alias("last_cursor"),
        F.coalesce(F.col("far_more") == "false", F.lit(False)).alias("complete"))
    cyclic = resolved.where(F.col("first").isNotNull() & ~F.col("done")).select(
        "start_fetched_at", F.lit(1).cast("bigint").alias("pages"), F.lit(start_key).alias("last_cursor"),
        "cursor", "more", F.array(F.lit(start_key)).alias("seen"))
    out = one_page.unionByName(ended)
    if not cyclic.isEmpty():
        walked = _walk(cyclic, nodes).select(
            "start_fetched_at", "pages", "last_cursor",
            F.coalesce(F.col("more") == "false", F.lit(False)).alias("complete"))
        out = out.unionByName(walked)
    return out


def chain_pages(pages: DataFrame, feed: str, start_key: str = "start", cursor_path: str = "$.cursor",
                more_path: str = "$.has_more") -> DataFrame:
    """Every page of every chain: the landed columns, with ``page_no`` counted from the start, and ``start_fetched_at``.

    Chains start and go on as in :func:`cursor_chains`.  A key that was
    answered again after a failure gives its first usable page; one that
    only failed gives the failure, which ends the chain, and a cursor whose
    page was never landed ends it with a row of status 404.  Each round
    doubles the number of pages reached in all chains.
    """
    usable = F.coalesce((F.col("status") == 200) & body_is_json(), F.lit(False))
    read = (pages.where(F.col("feed") == feed).withColumn("usable", usable)
            .withColumn("cursor", F.when(F.col("usable"), F.get_json_object("body", cursor_path)))
            .withColumn("more", F.when(F.col("usable"), F.get_json_object("body", more_path)))
            .withColumn("next", F.when(_goes_on() & (F.col("cursor") != start_key), F.col("cursor"))))
    first = F.min_by(F.struct(*pages.columns, "next"), F.struct(~F.col("usable"), "fetched_at", "page_no", "body"))
    nodes = read.where(F.col("request_key") != start_key).groupBy(F.col("request_key").alias("key")).agg(
        first.alias("page"))
    starts = (read.where((F.col("request_key") == start_key) & F.col("usable"))
              .groupBy(F.sha2("body", 256).alias("chain")).agg(first.alias("page"))
              .withColumn("start_fetched_at", F.col("page.fetched_at")))
    links = materialize(nodes.select("key", F.col("page.next").alias("to")), "chain-links")
    jumps = links.where(F.col("to").isNotNull())
    reached = materialize(starts.select("chain", "start_fetched_at", F.col("page.next").alias("key"),
                                        F.lit(2).alias("at")).where(F.col("key").isNotNull()), "chain-reached")
    before, step = reached.count(), 1
    while True:
        ahead = reached.join(jumps, "key").select("chain", "start_fetched_at", F.col("to").alias("key"),
                                                  (F.col("at") + step).alias("at"))
        # A page met twice lies on a cycle and keeps its first place.
        reached = materialize(reached.unionByName(ahead).groupBy("chain", "start_fetched_at", "key")
                              .agg(F.min("at").alias("at")), "chain-reached")
        now = reached.count()
        if now == before:
            break
        before, step = now, step * 2
        jumps = materialize(jumps.join(jumps.select(F.col("key").alias("to"), F.col("to").alias("far")), "to")
                            .select("key", F.col("far").alias("to")), "chain-jumps")
    found = starts.withColumn("at", F.lit(1)).withColumn("key", F.lit(start_key)).unionByName(
        reached.join(nodes, "key", "left"))
    own = {"feed": F.lit(feed), "request_key": F.col("key"), "status": F.coalesce("page.status", F.when(
        F.col("page").isNull(), 404)), "page_no": F.col("at")}
    return found.select(*[own.get(c, F.col(f"page.{c}")).alias(c) for c in pages.columns], "start_fetched_at")
