"""Data sources and sinks: table directories, landed feed files, CSV exports and SQL."""
