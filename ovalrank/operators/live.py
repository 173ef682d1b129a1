"""Probabilities for games in progress."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovalrank.functions.probability import skellam_outcomes

GAME_MINUTES = 80


def time_left(minute):
    """Fraction of the game left: max(0, 80 - minute) / 80; null when unknown."""
    left = F.greatest(F.lit(0.0), (F.lit(GAME_MINUTES) - minute).cast("double")) / GAME_MINUTES
    return F.when(minute.isNotNull(), left)  # greatest() alone would skip the null


def in_game_probabilities(states: DataFrame) -> DataFrame:
    """Win, lose and tie of side A from each observed score state.

    The remaining points are Poisson with the pre-game means scaled by the fraction
    left; the current lead shifts the difference. With nothing left the outcome is
    the sign of the lead.
    """
    ft = time_left(F.col("minute"))
    up = (F.col("points_a") - F.col("points_b")).cast("int")
    s = states.select("state_id", "match_id", ft.alias("ft"), up.alias("up"),
                      "expected_a", "expected_b")
    o = skellam_outcomes(F.col("ft") * F.col("expected_a"), F.col("ft") * F.col("expected_b"),
                         F.col("up"))
    known = F.col("ft").isNotNull()
    return s.select("state_id", "match_id", "ft", "up",
                    F.when(known, o["win"]).alias("win"),
                    F.when(known, o["lose"]).alias("lose"),
                    F.when(known, o["tie"]).alias("tie"))
