"""Spark jobs for a roadside-billboard marketplace.

The package turns the marketplace's tables (companies, users, listings, advertisers,
favorites, congestion readings, the scoring queue, audit events, write requests and
sign-in attempts) into reports, cleaned tables, applied change feeds and streams.
Every operator is a function from DataFrames to DataFrames; ``hoardline.plans``
holds runners that read a folder of Parquet tables and call them.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
