"""DataFrame-to-DataFrame operators: ingest, selection, scoring, the mart, reports and checks."""
