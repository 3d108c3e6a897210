"""Structured Streaming jobs that update output tables as new files arrive."""
