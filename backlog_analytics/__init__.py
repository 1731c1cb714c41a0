"""Spark-native analytics for periodic waiting-list snapshots.

A snapshot counts the patients still waiting on one date, split by specialty,
case type, age bracket and waiting-time band. The package ingests the raw
extract files, cleans them into a snapshot fact table, profiles it, and answers
current-backlog, year-over-year, ranking, cohort and drill-down questions.

Every operator is a plain function from DataFrame to DataFrame (or Column to
Column), so Catalyst plans the whole query and the work runs on the cluster.
"""

__version__ = "0.1.0"
