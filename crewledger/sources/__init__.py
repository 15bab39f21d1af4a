"""Data sources and sinks: the paginated API, files, warehouse tables and databases."""
