"""Structured Streaming jobs: landing topic records and poll responses, live state and alerts."""
