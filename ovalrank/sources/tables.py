"""Access to the stored input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables a data folder holds, each one Parquet file or folder named <table>.parquet.
INPUT_TABLES = (
    "competitions", "team_aliases", "league_feed", "season_files", "result_pages",
    "match_pages", "country_pages", "live_states", "tiers", "table_pages", "odds_sheets",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table; Parquet lets Catalyst prune columns and push filters."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, base).league_feed`` reads that table."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
