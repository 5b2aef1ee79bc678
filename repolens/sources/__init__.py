"""Sources and sinks: base tables, text exports and their round trips."""
