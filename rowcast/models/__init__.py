"""Fitting, tuning, saving and scoring of linear, logistic and tree models."""
