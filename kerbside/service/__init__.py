"""Rider-facing service metrics: travel times, headways, transfers and punctuality."""
