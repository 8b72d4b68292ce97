"""chronomart: a Spark-native historical star schema.

Turns versioned operational tables (customer memberships and profiles, domain groups and the
web domains in them) into a star schema with full history: staged and collapsed histories,
current and historical dimensions, bridge tables, an interval fact table, a month-end snapshot
cube and monthly metrics, plus profiling jobs that measure the quality of the raw sources.

Every job is a plain function from DataFrames (or a source folder) to a DataFrame, built from
Spark's own DataFrame operators so that Catalyst and adaptive execution plan the work.
"""

__version__ = "0.1.0"
