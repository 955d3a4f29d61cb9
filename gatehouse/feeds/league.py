"""League statistics: box scores per game, people, teams and standings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.pages import answered_pages, latest_records, parsed_pages

BOXSCORE_FEED, PEOPLE_FEED, TEAMS_FEED, STANDINGS_FEED = "league.boxscore", "league.people", "league.teams", "league.standings"

PLAYER = ("person: struct<id: bigint, fullName: string>, position: struct<code: string>, "
          "stats: struct<skaterStats: struct<timeOnIce: string, goals: bigint, assists: bigint, shots: bigint>, "
          "goalieStats: struct<timeOnIce: string, saves: bigint>>")
SIDE = f"struct<team: struct<id: bigint>, players: map<string, struct<{PLAYER}>>>"
PERSON = "id bigint, fullName string, birthDate string"
TEAM = "id bigint, name string, venue struct<city: string>"
TEAM_RECORD = ("team: struct<id: bigint, name: string>, leagueRecord: struct<wins: bigint, losses: bigint, ot: bigint>, "
               "points: bigint")


def clock_seconds(c) -> Column:
    """``minutes:seconds`` as seconds; minutes may exceed 59."""
    return F.split_part(c, F.lit(":"), F.lit(1)).try_cast("bigint") * 60 + F.split_part(c, F.lit(":"), F.lit(2)).try_cast("bigint")


def player_games(pages: DataFrame) -> DataFrame:
    """One row per game, side and player of the box score that was fetched last.

    Players are the values of an object whose keys differ from game to game,
    so they are read as a map and its keys ignored.
    """
    last = (parsed_pages(answered_pages(pages, BOXSCORE_FEED), f"teams struct<away: {SIDE}, home: {SIDE}>")
            .groupBy(F.col("request_key").alias("game_id"))
            .agg(F.max_by("parsed.teams", F.struct("fetched_at", "page_no")).alias("teams")))
    sides = last.select("game_id", F.explode(F.create_map(
        F.lit("away"), F.col("teams.away"), F.lit("home"), F.col("teams.home"))).alias("side", "s"))
    players = sides.select("game_id", "side", F.col("s.team.id").alias("team_id"), F.explode(F.map_values("s.players")).alias("p"))
    skater, goalie = F.col("p.stats.skaterStats"), F.col("p.stats.goalieStats")
    return players.select(
        "game_id", "side", "team_id", F.col("p.person.id").alias("player_id"), F.col("p.person.fullName").alias("full_name"),
        F.col("p.position.code").alias("position"), skater["goals"].alias("goals"), skater["assists"].alias("assists"),
        skater["shots"].alias("shots"), goalie["saves"].alias("saves"),
        clock_seconds(F.coalesce(skater["timeOnIce"], goalie["timeOnIce"])).alias("toi_seconds"))


def people(pages: DataFrame) -> DataFrame:
    return latest_records(pages, PEOPLE_FEED, PERSON, "id", path="people")


def teams(pages: DataFrame) -> DataFrame:
    return latest_records(pages, TEAMS_FEED, TEAM, "id", path="teams")


def standings(pages: DataFrame) -> DataFrame:
    """The last landed record of every season and team."""
    parsed = parsed_pages(answered_pages(pages, STANDINGS_FEED), f"records array<struct<teamRecords: array<struct<{TEAM_RECORD}>>>>")
    groups = parsed.select("request_key", "fetched_at", "page_no", F.posexplode("parsed.records").alias("i", "group"))
    found = groups.select("request_key", "fetched_at", "page_no", "i", F.posexplode("group.teamRecords").alias("j", "r"))
    last = (found.where(F.col("r.team.id").isNotNull()).groupBy(F.col("request_key").alias("season"), F.col("r.team.id").alias("team_id"))
            .agg(F.max_by("r", F.struct("fetched_at", "page_no", "i", "j")).alias("r")))
    return last.select("season", "team_id", F.col("r.team.name").alias("team_name"), "r.leagueRecord.wins", "r.leagueRecord.losses",
                       "r.leagueRecord.ot", "r.points")
