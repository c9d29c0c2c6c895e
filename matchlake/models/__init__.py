"""Outcome, champion, playstyle and anomaly detection models, trained on all games with Spark."""
