"""Sources and sinks: topics, line-delimited streams, Parquet tables and the shared directory."""
