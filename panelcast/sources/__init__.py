"""Sources and sinks: typed table scans, calendars, generators, the bucketed store and CSV export."""
