"""Store, league and game-day jobs against reference SQL, and their steps on made-up pages."""

import datetime as dt
import json

import pytest

from gatehouse.feeds import league
from gatehouse.operators.tables import Warehouse
from gatehouse.plans import league as league_jobs
from oracle import assert_same, duck


def made_pages(spark, pages):
    """Made-up landed pages: (feed, request key, body or text, hour of the fetch)."""
    return spark.createDataFrame(
        [(feed, key, 1, 200, {"Date": "x"}, body if isinstance(body, str) else json.dumps(body), 0.1, dt.datetime(2024, 1, 1, hour))
         for feed, key, body, hour in pages],
        "feed string, request_key string, page_no int, status int, headers map<string,string>, body string, elapsed_s double, fetched_at timestamp")


def test_player_games_take_the_last_page_and_list_missing_people(spark):
    def player(i, **stats):
        return {"person": {"id": i, "fullName": f"P{i}"}, "position": {"code": "C"}, "stats": stats}

    def game(players):
        return {"teams": {"away": {"team": {"id": 9}, "players": players}, "home": {"team": {"id": 8}}}}

    pages = made_pages(spark, [
        ("league.boxscore", "1", game({"ID5": player(5)}), 1),
        ("league.boxscore", "1", game({"odd key": player(1, skaterStats={"timeOnIce": "75:05", "goals": 2}), "": player(2)}), 2),
        ("league.boxscore", "1", '{"teams": {"away": ', 3),
        ("league.people", "1", {"people": [{"id": 1}]}, 1)])
    wh = Warehouse.open(spark)
    got = {r.player_id: (r.side, r.goals, r.shots, r.toi_seconds) for r in league_jobs.load_player_games(wh, pages).collect()}
    assert got == {1: ("away", 2, None, 4505), 2: ("away", None, None, None)}
    assert [r.player_id for r in wh.table(league_jobs.PENDING_PEOPLE).collect()] == [2]
    assert [r.reason for r in wh.table("league_boxscore_quarantine").collect()] == ["unparseable"]
    assert league.player_games(pages.limit(0)).count() == 0
