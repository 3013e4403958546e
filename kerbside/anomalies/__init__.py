"""Anomaly detection: slow legs, incidents, detours, stalled vehicles and anomalous trips."""
