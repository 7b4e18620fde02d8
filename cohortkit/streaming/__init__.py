"""Structured Streaming jobs that update tables incrementally, and utilities to replay tables through them."""
