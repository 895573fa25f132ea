"""The movie rating warehouse: ratings, user tags, curated tags and the movie catalogue."""
