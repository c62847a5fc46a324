"""Repetition prediction for competitors in lifting contests."""
