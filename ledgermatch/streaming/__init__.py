"""Structured Streaming jobs: intake, running counts and re-reconciling runs as lines arrive."""
