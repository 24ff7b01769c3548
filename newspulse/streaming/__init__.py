"""Structured Streaming jobs that keep news tables current as event files land."""
