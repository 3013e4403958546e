"""Derive trips, stop visits and stop-to-stop legs from GPS readings."""
