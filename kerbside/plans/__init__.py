"""Composite jobs: database setup, the staged pipeline, and the feed-to-stop-times pipeline."""
