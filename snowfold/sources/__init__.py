"""Sources and sinks: delivered CSV files and the append-only staging table."""
