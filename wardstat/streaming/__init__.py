"""Structured Streaming forms of the nightly reports and of the user ingest."""
