"""Topic logs, consumer groups and continuous ingest on Structured Streaming."""
