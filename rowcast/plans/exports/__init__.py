"""Profiling, validation and loading of raw CSV exports."""
