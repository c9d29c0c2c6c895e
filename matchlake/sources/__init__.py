"""Data sources and sinks: input tables, lake tables and the web API."""
