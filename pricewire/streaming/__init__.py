"""Structured Streaming jobs over the bar feed, the crawl and search responses."""
