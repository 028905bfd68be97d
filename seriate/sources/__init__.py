"""Data sources and sinks: declared tables, raw feeds, generated series and folders."""
