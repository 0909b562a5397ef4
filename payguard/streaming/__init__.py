"""Structured Streaming jobs: windowed request and prediction monitors, late-label upserts,
online account history, live scoring and scheduled drift checks."""
