"""Data sources and sinks: source CSV files, the data lake and the serving store."""
