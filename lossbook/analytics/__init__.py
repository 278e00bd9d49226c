"""Batch reports over the cleaned feeds and the claims fact table."""
