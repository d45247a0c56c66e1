"""Structured Streaming jobs over crawl records arriving as files."""
