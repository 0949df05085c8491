"""Structured Streaming jobs: replayed feeds, idempotent sinks, restartable queries."""
