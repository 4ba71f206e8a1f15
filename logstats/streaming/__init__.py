"""Structured Streaming jobs: word counts, playback messages and URL hits over message streams."""
