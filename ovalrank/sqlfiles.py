"""SQL files that state what some jobs return, kept beside the code they describe.

Each file computes one table from the input tables registered as views under their
own names; the tests run them with DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

# Query name -> (package holding the file, file stem).
SQL_FILES = {
    "load_league_games": ("ovalrank.sources", "current_league_games"),
    "validate_league_feed": ("ovalrank.sources", "feed_rule_breaks"),
    "read_season_files": ("ovalrank.sources", "season_file_games"),
    "canonicalize_team_names": ("ovalrank.sources", "canonical_team_names"),
    "extract_lookups": ("ovalrank.sources", "country_lookups"),
    "flatten_country_pages": ("ovalrank.sources", "country_rows"),
    "build_team_history": ("ovalrank.sources", "team_naming_periods"),
    "flatten_match_pages": ("ovalrank.sources", "flat_matches"),
    "extract_scraped_matches": ("ovalrank.sources", "scraped_page_games"),
    "parse_scraped_kickoffs": ("ovalrank.sources", "scraped_kickoff_times"),
    "merge_results_and_fixtures": ("ovalrank.sources", "merged_scraped_games"),
    "standardize_international_results": ("ovalrank.operators", "international_scoring_rows"),
    "rest_days": ("ovalrank.operators", "international_rest_days"),
    "bucket_rest": ("ovalrank.operators", "rest_buckets"),
    "restrict_to_tiers": ("ovalrank.operators", "tiered_men_rows"),
    "require_min_games": ("ovalrank.operators", "rows_of_regular_teams"),
    "resolve_teams_as_of": ("ovalrank.operators", "sides_as_of_date"),
    "training_frame": ("ovalrank.operators", "weighted_training_rows"),
    "parameter_levels": ("ovalrank.operators", "model_term_levels"),
    "upcoming_international_fixtures": ("ovalrank.operators", "upcoming_cohort_matches"),
    "missing_venue_audit": ("ovalrank.operators", "matches_without_venue_country"),
    "validate_results": ("ovalrank.operators", "result_table_problems"),
    "short_turnarounds": ("ovalrank.operators", "cup_short_turnarounds"),
    "standardize_league_results": ("ovalrank.operators", "league_scoring_rows"),
    "upcoming_league_fixtures": ("ovalrank.operators", "upcoming_league_fixtures"),
    "outcome_probabilities": ("ovalrank.functions", "pregame_outcome_probabilities"),
    "in_game_probabilities": ("ovalrank.functions", "in_game_outcome_probabilities"),
    "margin_distribution": ("ovalrank.functions", "nb_margin_probabilities"),
}


def load(package: str, stem: str) -> str:
    """Text of ``<stem>.sql`` in ``package``."""
    return resources.files(package).joinpath(f"{stem}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {name: load(pkg, stem) for name, (pkg, stem) in SQL_FILES.items()}
