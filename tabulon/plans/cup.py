"""Football tournament and match jobs.

``cup_matches`` holds match records as read from a header CSV (all text);
``cup_tournaments`` is a small fixed table of tournaments, one per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.parsing import DECIMAL_TEXT, int_or_null
from tabulon.operators.relational import (
    count_rows,
    crosstab,
    describe,
    drop_nulls,
    drop_sentinel,
    filter_columns_equal,
    filter_equals,
    filter_in,
    max_by_group,
    rename,
    rows_at_max,
    sum_by,
    top_k,
)
from tabulon.sources.catalog import run_sql
from tabulon.sources.files import field_counts, read_csv, read_table

MATCH_COLUMNS = [
    "match_id", "year", "datetime", "stage", "stadium", "city",
    "home_team", "home_goals", "away_goals", "away_team", "attendance",
]
TOURNAMENT_COLUMNS = [
    "year", "country", "winner", "runners_up", "third", "fourth",
    "goals_scored", "qualified_teams", "matches_played", "attendance",
]
# Header of the comma-separated tournament file.
TOURNAMENT_HEADER = "Year,Country,Winner,Runners-Up,Third,Fourth,GoalsScored,QualifiedTeams,MatchesPlayed,Attendance"


def matches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cup_matches")


def tournaments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cup_tournaments")


def goals(c: str):
    """Goal text to a double: optional sign, digits, optional fraction."""
    col = F.col(c)
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast("double"))


def typed_matches(df: DataFrame) -> DataFrame:
    """Match records with goal counts as doubles; everything else as text."""
    return df.select(
        *[goals(c).alias(c) if c in ("home_goals", "away_goals") else F.col(c) for c in MATCH_COLUMNS]
    )


def cup_matches_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Every match record with goal counts as numbers."""
    return typed_matches(matches(spark, folder))


def cup_matches_in_year(spark: SparkSession, folder: str, year: str = "2014") -> DataFrame:
    """Number of match records in one year (exact text)."""
    n = count_rows(matches(spark, folder), F.col("year") == year)
    return n.select(F.lit(year).alias("year"), F.col("count").cast("bigint").alias("matches"))


def cup_team_stage_appearances(spark: SparkSession, folder: str, stage: str = "Semi-finals",
                               team: str = "Doanulora") -> DataFrame:
    """How often one team played at home in one stage."""
    hits = filter_equals(matches(spark, folder), {"stage": stage, "home_team": team})
    return count_rows(hits).select(F.col("count").cast("bigint").alias("appearances"))


def cup_finals(spark: SparkSession, folder: str, stage: str = "Final") -> DataFrame:
    """All records of final matches."""
    return typed_matches(matches(spark, folder)).filter(F.col("stage") == stage)


def cup_stage_team_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Stage against home team over the full grid, zeros included."""
    return crosstab(matches(spark, folder), "stage", "home_team", "count")


def cup_attendance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, and text minimum and maximum of attendance."""
    return describe(matches(spark, folder), F.col("attendance")).select(
        F.col("count").cast("bigint"), "mean", "stddev", "min", "max"
    )


def cup_max_away_goals_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Largest away goal count per year; rows with a NULL in either column dropped."""
    typed = typed_matches(matches(spark, folder))
    return drop_nulls(max_by_group(typed, ["year"], "away_goals", "max_away_goals"))


def cup_home_goals_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Total home goals per home team, ordered by team."""
    typed = typed_matches(matches(spark, folder))
    return drop_nulls(sum_by(typed, ["home_team"], "home_goals", "home_goals")).orderBy("home_team")


def cup_matches_with_host(spark: SparkSession, folder: str) -> DataFrame:
    """Match records joined to their tournament's host and winner.

    The tournament table is small and fixed, so Spark broadcasts it; the
    match side is never shuffled.
    """
    m = matches(spark, folder).select("match_id", "year", "home_team", "away_team")
    t = tournaments(spark, folder).select("year", F.col("country").alias("host"), "winner")
    joined = m.join(t, "year")
    return joined.select(
        "match_id", "year", "home_team", "away_team", "host", "winner",
        F.coalesce(F.col("home_team") == F.col("host"), F.lit(False)).alias("home_is_host"),
    )


def cup_top_host_goals(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Hosts of the k tournaments with the most goals."""
    t = drop_sentinel(tournaments(spark, folder), "goals_scored", "NULL")
    g = t.select("year", "country", int_or_null("goals_scored").alias("goals_scored"))
    top = top_k(g, [F.col("goals_scored").desc_nulls_last(), F.col("year").asc()], k)
    return top.select(F.col("rank").cast("int"), "year", "country", "goals_scored")


def cup_host_won(spark: SparkSession, folder: str) -> DataFrame:
    """Tournaments won by the host country, by year."""
    won = filter_columns_equal(tournaments(spark, folder), "country", "winner")
    return won.select("year", "country", "winner").orderBy("year")


def cup_zero_years(spark: SparkSession, folder: str,
                   years: tuple[str, ...] = ("1930", "1950", "1970", "1990", "2010")) -> DataFrame:
    """Winner and runner-up of tournaments in a listed set of years."""
    return filter_in(tournaments(spark, folder), "year", years).select("year", "winner", "runners_up")


def cup_tournament_year(spark: SparkSession, folder: str, year: int = 2014) -> DataFrame:
    """All details of one tournament year, the year compared as a number."""
    t = tournaments(spark, folder)
    return t.filter(int_or_null(F.trim("year")) == year).select(*TOURNAMENT_COLUMNS)


def cup_most_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Tournaments with the most matches played, all ties included."""
    t = tournaments(spark, folder).withColumn("matches_played", int_or_null(F.trim("matches_played")))
    return rows_at_max(t, "matches_played").select(*TOURNAMENT_COLUMNS)


def tournament_lines_field_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Drop header lines, split on commas, count lines per field count."""
    body = lines.filter(F.col(col) != F.lit(TOURNAMENT_HEADER))
    return field_counts(body, ",", col).select(F.col("fields").cast("int"), F.col("lines").cast("bigint"))


# --- the same results as DuckDB SQL over the raw tables, used by the tests ---

_GOALS = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]*)?') THEN TRY_CAST({c} AS DOUBLE) END"

CUP_MATCHES_TYPED_SQL = f"""
SELECT match_id, year, datetime, stage, stadium, city, home_team,
       {_GOALS.format(c="home_goals")} AS home_goals, {_GOALS.format(c="away_goals")} AS away_goals,
       away_team, attendance
FROM cup_matches
"""

CUP_MATCHES_IN_YEAR_SQL = """
SELECT '2014' AS year, COUNT(*) AS matches FROM cup_matches WHERE year = '2014'
"""

CUP_TEAM_STAGE_APPEARANCES_SQL = """
SELECT COUNT(*) AS appearances FROM cup_matches WHERE stage = 'Semi-finals' AND home_team = 'Doanulora'
"""

CUP_FINALS_SQL = f"SELECT * FROM ({CUP_MATCHES_TYPED_SQL}) WHERE stage = 'Final'"

CUP_STAGE_TEAM_CROSSTAB_SQL = """
WITH l AS (SELECT coalesce(stage, 'null') AS s, coalesce(home_team, 'null') AS t FROM cup_matches),
c AS (SELECT s, t, COUNT(*) AS n FROM l GROUP BY s, t),
ss AS (SELECT DISTINCT s FROM l), tt AS (SELECT DISTINCT t FROM l)
SELECT ss.s AS stage, tt.t AS home_team, coalesce(c.n, 0) AS count
FROM ss CROSS JOIN tt LEFT JOIN c ON c.s = ss.s AND c.t = tt.t
"""

CUP_ATTENDANCE_SUMMARY_SQL = """
WITH a AS (SELECT attendance,
  CASE WHEN regexp_full_match(attendance, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
       THEN TRY_CAST(attendance AS DOUBLE) END AS x FROM cup_matches)
SELECT COUNT(attendance) AS count, AVG(x) AS mean, STDDEV_SAMP(x) AS stddev,
       MIN(attendance) AS min, MAX(attendance) AS max FROM a
"""

CUP_MAX_AWAY_GOALS_BY_YEAR_SQL = f"""
SELECT year, MAX(away_goals) AS max_away_goals FROM ({CUP_MATCHES_TYPED_SQL}) GROUP BY year
HAVING year IS NOT NULL AND MAX(away_goals) IS NOT NULL
"""

CUP_HOME_GOALS_BY_TEAM_SQL = f"""
SELECT home_team, SUM(home_goals) AS home_goals FROM ({CUP_MATCHES_TYPED_SQL}) GROUP BY home_team
HAVING home_team IS NOT NULL AND SUM(home_goals) IS NOT NULL
"""

CUP_MATCHES_WITH_HOST_SQL = """
SELECT m.match_id, m.year, m.home_team, m.away_team, t.country AS host, t.winner,
       coalesce(m.home_team = t.country, false) AS home_is_host
FROM cup_matches m JOIN cup_tournaments t ON m.year = t.year
"""

CUP_TOP_HOST_GOALS_SQL = """
WITH g AS (SELECT year, country,
  CASE WHEN regexp_full_match(goals_scored, '-?[0-9]+') THEN TRY_CAST(goals_scored AS INTEGER) END AS goals_scored
  FROM cup_tournaments WHERE goals_scored IS NULL OR goals_scored <> 'NULL'),
r AS (SELECT row_number() OVER (ORDER BY goals_scored DESC NULLS LAST, year ASC) AS rn, * FROM g)
SELECT CAST(rn AS INTEGER) AS rank, year, country, goals_scored FROM r WHERE rn <= 10
"""

CUP_HOST_WON_SQL = """
SELECT year, country, winner FROM cup_tournaments WHERE country = winner
"""

CUP_ZERO_YEARS_SQL = """
SELECT year, winner, runners_up FROM cup_tournaments WHERE year IN ('1930', '1950', '1970', '1990', '2010')
"""

CUP_TOURNAMENT_YEAR_SQL = """
SELECT * FROM cup_tournaments WHERE TRY_CAST(trim(year) AS INTEGER) = 2014
"""

CUP_MOST_MATCHES_SQL = """
WITH t AS (SELECT * REPLACE (
  CASE WHEN regexp_full_match(trim(matches_played), '-?[0-9]+') THEN TRY_CAST(trim(matches_played) AS INTEGER) END
  AS matches_played) FROM cup_tournaments)
SELECT * FROM t WHERE matches_played = (SELECT MAX(matches_played) FROM t)
"""

CUP_TOURNAMENT_LINES_SQL = f"""
WITH lines AS (
  SELECT '{TOURNAMENT_HEADER}' AS v
  UNION ALL
  SELECT concat_ws(',', {', '.join(f"coalesce({c}, '')" for c in TOURNAMENT_COLUMNS)}) FROM cup_tournaments)
SELECT CAST(len(string_split(v, ',')) AS INTEGER) AS fields, COUNT(*) AS lines
FROM lines WHERE v <> '{TOURNAMENT_HEADER}' GROUP BY 1
"""


# Names of a match file's header, in file order, and the columns they hold.
MATCH_HEADER = {
    "Year": "year", "Datetime": "datetime", "Stage": "stage", "Stadium": "stadium", "City": "city",
    "Home Team Name": "home_team", "Home Team Goals": "home_goals", "Away Team Goals": "away_goals",
    "Away Team Name": "away_team", "Attendance": "attendance", "MatchID": "match_id",
}


def import_match_files(spark: SparkSession, path: str) -> DataFrame:
    """Match records of comma-delimited files with a header whose names hold spaces.

    Fields are text, empty ones NULL; the four team columns are renamed and goals become numbers.
    """
    loaded = read_csv(spark, path, line_breaks=True)
    loaded = loaded.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in loaded.columns])
    named = rename(loaded, {
        "Home Team Name": "Home_Team", "Home Team Goals": "Home_Team_Goals",
        "Away Team Goals": "Away_Team_Goals", "Away Team Name": "Away_Team",
    })
    return named.withColumns({c: goals(c) for c in ("Home_Team_Goals", "Away_Team_Goals")})


TEAM_RECORDS_REPORT = """
WITH cleaned AS (
    SELECT match_id, year, stage, home_goals, away_goals,
           replace(home_team, 'rn">', '') AS home_team, replace(away_team, 'rn">', '') AS away_team
    FROM typed_match_records
    WHERE year IS NOT NULL AND home_goals IS NOT NULL AND away_goals IS NOT NULL
      AND home_team IS NOT NULL AND away_team IS NOT NULL
),
games AS (
    SELECT DISTINCT * FROM cleaned WHERE match_id IS NOT NULL
    UNION ALL
    SELECT * FROM cleaned WHERE match_id IS NULL
),
sides AS (
    SELECT year, stage, inline(array(
        struct(home_team AS team, home_goals AS scored, away_goals AS conceded),
        struct(away_team AS team, away_goals AS scored, home_goals AS conceded)
    ))
    FROM games
)
SELECT year, team, count(*) AS played,
       count_if(scored > conceded) AS won, count_if(scored = conceded) AS drawn, count_if(scored < conceded) AS lost,
       sum(scored) AS goals_for, sum(conceded) AS goals_against,
       get(array('Round of 16', 'Quarter-finals', 'Semi-finals', 'Match for third place', 'Final'),
           CAST(max(array_position(
               array('Round of 16', 'Quarter-finals', 'Semi-finals', 'Match for third place', 'Final'), stage
           )) AS INT) - 1) AS furthest_stage
FROM sides GROUP BY year, team
"""


def cup_team_records(spark: SparkSession, folder: str) -> DataFrame:
    """Record of every team in every tournament: wins, draws, losses, goals and furthest stage."""
    return run_sql(spark, TEAM_RECORDS_REPORT, typed_match_records=typed_matches(matches(spark, folder)))


CUP_TEAM_RECORDS_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY match_id) AS copy,
           CASE WHEN regexp_full_match(home_goals, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN home_goals::DOUBLE END AS h,
           CASE WHEN regexp_full_match(away_goals, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN away_goals::DOUBLE END AS a
    FROM cup_matches
),
games AS (
    SELECT * FROM numbered WHERE (match_id IS NULL OR copy = 1) AND year IS NOT NULL
      AND home_team IS NOT NULL AND away_team IS NOT NULL AND h IS NOT NULL AND a IS NOT NULL
),
sides AS (
    SELECT year, replace(home_team, 'rn">', '') AS team, h AS f, a AS c, stage FROM games
    UNION ALL SELECT year, replace(away_team, 'rn">', ''), a, h, stage FROM games
),
stages AS (
    SELECT * FROM (VALUES ('Round of 16', 1), ('Quarter-finals', 2), ('Semi-finals', 3),
                          ('Match for third place', 4), ('Final', 5)) AS s(stage, place)
)
SELECT year, team, COUNT(*) AS played, COUNT(*) FILTER (f > c) AS won, COUNT(*) FILTER (f = c) AS drawn,
       COUNT(*) FILTER (f < c) AS lost, SUM(f) AS goals_for, SUM(c) AS goals_against,
       arg_max(stages.stage, place) AS furthest_stage
FROM sides LEFT JOIN stages USING (stage) GROUP BY year, team
"""
