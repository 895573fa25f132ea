"""Spark pipelines for raw marketplace, movie rating, web capture and hand-sign data."""
