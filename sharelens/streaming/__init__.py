"""Structured Streaming versions of the fact load, the monthly series and the landed-file ingest."""
