"""Reading and writing: input tables, staging and score files, CSV exports, warehouse tables."""
