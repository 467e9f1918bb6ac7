"""Structured Streaming jobs: continuous landing, state tables and the hourly refresh."""
