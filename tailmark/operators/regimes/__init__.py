"""Regime detectors and per-regime summary statistics."""
