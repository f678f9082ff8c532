"""Structured Streaming forms of the running functions, the crawl and ingestion."""
