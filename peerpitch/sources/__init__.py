"""Data sources and sinks: input tables, raw provider files, warehouse tables and the published site."""
