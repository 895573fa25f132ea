"""Parse captured web pages, API responses and scraped records into flat tables."""
