"""Data quality audits across the four model input tables."""
