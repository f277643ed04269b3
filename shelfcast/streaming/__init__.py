"""Structured Streaming jobs that incrementally update a warehouse as files land."""
