"""Structured Streaming jobs: search requests, clap posts and account events."""
