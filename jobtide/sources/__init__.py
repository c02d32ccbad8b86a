"""Sources and sinks for listings: job sites, tables, history storage and CSV files."""
