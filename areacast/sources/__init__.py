"""Data sources and sinks: raw tables, delivered text files and the job workspace."""
