"""Sources and sinks: landing files, CSV parsing, Parquet history and sinks, catalog, export."""
