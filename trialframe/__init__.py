"""Spark jobs for clinical-trial data capture tables.

The package turns landed entity tables (studies, sites, subjects, forms, variables, intervals, visits,
records, record revisions, data queries, users, submissions and the daily load control history) into
typed tables, analysis exports, validation reports and load bookkeeping, all as DataFrame plans.

Layout:

- ``functions``: column expressions (payload JSON, ISO timestamps, filter specifications, names).
- ``sources``: readers for landed tables, page envelopes, a paged service and data dictionaries.
- ``operators``: DataFrame-to-DataFrame building blocks (current state, reshaping, joins, checks).
- ``sinks``: writers for Parquet, CSV, JSON lines, JDBC and column-limited targets.
- ``streaming``: the incremental current-state load of records.
- ``plans``: ready-made jobs that read a folder of tables and run one report or load.
"""

__all__ = ["functions", "sources", "operators", "sinks", "streaming", "plans"]
