"""Structured Streaming versions of ingest, summary, search routing, travel upserts and ranking."""
