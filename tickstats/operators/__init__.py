"""Table-level operators: ingest, hourly summaries, changes, openings and closings,
percentiles, ranking, state runs and audits."""
