"""Structured Streaming jobs: lap store upsert, live fastest laps, weather windows."""
