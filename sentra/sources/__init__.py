"""Sources and sinks: text files, JSON Lines, CSV evaluation sets, tables."""
