"""Streaming ingestion: distinct-row appends and keyed merges that survive restarts."""
