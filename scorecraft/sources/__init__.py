"""Table sources and sinks: Parquet tables, raw CSV upload lines, scorecard bundles."""
