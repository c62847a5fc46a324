"""Profile, encode, fit, tune, score and evaluate tabular models on Apache Spark."""
