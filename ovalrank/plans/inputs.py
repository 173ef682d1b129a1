"""Shared first stages of the jobs: stored tables to games, results and the frame.

Each function takes a session and the folder holding the input tables and returns a
lazy DataFrame; nothing runs until a job writes or collects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ovalrank.operators.results import (
    international_as_results,
    standardize_international_results,
    standardize_league_results,
    training_frame,
)
from ovalrank.sources.international import flatten_match_pages, team_history_from_pages
from ovalrank.sources.league_feed import load_league_games
from ovalrank.sources.tables import Tables


def league_games(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return load_league_games(t.league_feed, t.team_aliases)


def league_results(spark: SparkSession, base: str) -> DataFrame:
    return standardize_league_results(league_games(spark, base), Tables(spark, base).competitions)


def international_matches(spark: SparkSession, base: str) -> DataFrame:
    return flatten_match_pages(Tables(spark, base).match_pages)


def team_history(spark: SparkSession, base: str) -> DataFrame:
    return team_history_from_pages(Tables(spark, base).country_pages)


def international_results(spark: SparkSession, base: str) -> DataFrame:
    return standardize_international_results(
        international_matches(spark, base), team_history(spark, base),
        Tables(spark, base).competitions)


def all_results(spark: SparkSession, base: str) -> DataFrame:
    """League and international scoring rows in one shape (team keys as text)."""
    return league_results(spark, base).unionByName(
        international_as_results(international_results(spark, base)))


def frame(spark: SparkSession, base: str) -> DataFrame:
    return training_frame(all_results(spark, base), Tables(spark, base).competitions)
