"""Sources and sinks: tables, the hourly archive, keyed serving tables, the topic."""
