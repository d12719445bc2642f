"""DataFrame-to-DataFrame operators: summaries, merges, changes, ingest and reports."""
