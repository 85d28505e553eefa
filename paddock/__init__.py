"""paddock: motorsport season analytics on Spark.

Turns landed timing-feed and session-results tables into conformed season
tables and reports (rolling form, cumulative points, consistency, places
gained, constructor momentum and more), for any number of series and seasons
in one Spark plan.
"""

__all__ = ["session", "schemas"]
