"""Data I/O: table schemas, CSV files, keyed tables and job outputs."""
