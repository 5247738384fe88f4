"""WARC web archives (ISO 28500): record format, Spark data source and page archiving."""
