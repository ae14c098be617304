"""Continuous versions of the landing, vault, snapshot and revenue jobs (Structured Streaming)."""
