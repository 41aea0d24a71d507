"""Data sources and sinks: document feeds, delimited files and warehouse tables."""
