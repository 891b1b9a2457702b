"""Polarity classifiers: training, scoring, persistence, tuning and explanations."""
