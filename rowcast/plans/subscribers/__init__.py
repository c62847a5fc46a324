"""Predict next month's usage and inactivity for course subscribers."""
