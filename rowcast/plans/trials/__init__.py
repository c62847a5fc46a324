"""Predict which free trials convert to paid subscriptions."""
