"""ovalrank: match ratings and forecasts for football-code competitions on Spark.

The library turns raw fixture feeds, season result files, scraped result pages and
international match pages into typed games, mirrors played games into scoring rows,
fits Poisson (and zero-inflated negative binomial) mixed models per competition, and
derives offense and defense ratings, strength of schedule, rankings, expected scores
and win, lose and tie probabilities. Every step is a function from DataFrames to a
DataFrame keyed by a ``competition`` column, so all competitions run in one plan.
"""

__all__ = ["session"]


def _ship_with_tasks() -> None:
    """Pickle the package's own functions by value into Python tasks.

    Pandas UDFs and ``mapInPandas`` steps call functions of this package; pickled by
    value, they reach executors that do not have the package installed (a notebook
    or a driver-only checkout), and an installed copy is never required to match.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
