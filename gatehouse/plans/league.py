"""League jobs: player statistics per game, and the standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.feeds import league
from gatehouse.operators.tables import Warehouse, pending_keys
from gatehouse.plans.common import RUN_TIME, landed
from gatehouse.plans.ticketing import quarantine_failed_pages

PENDING_PEOPLE = "league_people_pending"


def load_player_games(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Box scores stored per game and player; players without a people record are stored as still to load."""
    quarantine_failed_pages(wh, pages, league.BOXSCORE_FEED, "league_boxscore_quarantine")
    wh.replace("league_player_games", league.player_games(pages))
    games = wh.table("league_player_games")
    wh.replace(PENDING_PEOPLE, pending_keys(games, league.people(pages), "player_id", loaded_key="id"))
    return games


def league_player_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per game, side and player with goals, assists, shots, saves and time on the ice."""
    return load_player_games(Warehouse.open(spark, clock=lambda: RUN_TIME), landed(spark, data_dir, "vendor_pages"))


def league_standings_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams, people and standings stored; standings returned per season and team with place and home city.

    A season has as many rows as the league has teams, so ranking one in a
    window stays small.
    """
    wh = Warehouse.open(spark, clock=lambda: RUN_TIME)
    pages = landed(spark, data_dir, "vendor_pages")
    quarantine_failed_pages(wh, pages, [league.TEAMS_FEED, league.PEOPLE_FEED, league.STANDINGS_FEED], "league_quarantine")
    wh.replace("league_teams", league.teams(pages))
    wh.replace("league_people", league.people(pages))
    wh.replace("league_standings", league.standings(pages))
    cities = wh.table("league_teams").select(F.col("id").alias("team_id"), F.col("venue.city").alias("city"))
    place = F.rank().over(Window.partitionBy("season").orderBy(F.desc_nulls_last("points")))
    return wh.table("league_standings").join(cities, "team_id", "left").select(
        "season", "team_id", "team_name", "city", "wins", "losses", "ot", "points",
        F.when(F.col("points").isNotNull(), place).cast("bigint").alias("place"))


LEAGUE_PLAYER_GAMES_SQL = """
WITH g AS (SELECT request_key, arg_max(body, (fetched_at, page_no)) AS body FROM vendor_pages
           WHERE feed = 'league.boxscore' AND status = 200 AND json_valid(body) GROUP BY request_key),
s AS (SELECT request_key, side, body->'teams'->side AS t FROM g, (VALUES ('away'), ('home')) v(side)),
p AS (SELECT request_key, side, t->'team'->>'id' AS team_id, json_extract(t, '$.players."' || k || '"') AS p
      FROM (SELECT *, unnest(json_keys(t->'players')) AS k FROM s)),
f AS (SELECT *, p->'stats'->'skaterStats' AS k, p->'stats'->'goalieStats' AS g,
             coalesce(p->'stats'->'skaterStats'->>'timeOnIce', p->'stats'->'goalieStats'->>'timeOnIce') AS toi FROM p)
SELECT request_key, side, CAST(team_id AS BIGINT), CAST(p->'person'->>'id' AS BIGINT), p->'person'->>'fullName',
       p->'position'->>'code', CAST(k->>'goals' AS BIGINT), CAST(k->>'assists' AS BIGINT), CAST(k->>'shots' AS BIGINT),
       CAST(g->>'saves' AS BIGINT), CAST(split_part(toi, ':', 1) AS BIGINT) * 60 + CAST(split_part(toi, ':', 2) AS BIGINT)
FROM f
"""

LEAGUE_STANDINGS_REFRESH_SQL = """
WITH u AS (SELECT * FROM vendor_pages WHERE status = 200 AND json_valid(body)),
g AS (SELECT request_key, fetched_at, page_no, unnest(from_json(body->'records', '["JSON"]')) AS g,
             generate_subscripts(from_json(body->'records', '["JSON"]'), 1) AS i FROM u WHERE feed = 'league.standings'),
r AS (SELECT request_key, fetched_at, page_no, i, unnest(from_json(g->'teamRecords', '["JSON"]')) AS r,
             generate_subscripts(from_json(g->'teamRecords', '["JSON"]'), 1) AS j FROM g),
s AS (SELECT request_key AS season, CAST(r->'team'->>'id' AS BIGINT) AS team_id, arg_max(r, (fetched_at, page_no, i, j)) AS r
      FROM r WHERE (r->'team'->>'id') IS NOT NULL GROUP BY ALL),
t AS (SELECT CAST(t->>'id' AS BIGINT) AS team_id, arg_max(t->'venue'->>'city', fetched_at) AS city
      FROM (SELECT fetched_at, unnest(from_json(body->'teams', '["JSON"]')) AS t FROM u WHERE feed = 'league.teams') GROUP BY 1),
p AS (SELECT *, CAST(r->>'points' AS BIGINT) AS points FROM s LEFT JOIN t USING (team_id))
SELECT season, team_id, r->'team'->>'name', city, CAST(r->'leagueRecord'->>'wins' AS BIGINT),
       CAST(r->'leagueRecord'->>'losses' AS BIGINT), CAST(r->'leagueRecord'->>'ot' AS BIGINT), points,
       CASE WHEN points IS NOT NULL THEN 1 + (SELECT count(*) FROM p q WHERE q.season = p.season AND q.points > p.points) END
FROM p
"""
