"""Sources and sinks: declared schemas, bounded tables, replayed streams, text files."""
