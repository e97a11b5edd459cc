"""Structured Streaming jobs: continuous landing, stream-wide dedupe and bar maintenance."""
