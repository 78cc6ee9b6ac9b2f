"""Structured Streaming jobs: streamed metrics, continuous segment refresh, streamed loading."""
