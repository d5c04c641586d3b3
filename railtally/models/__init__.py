"""Delay prediction with Spark ML: feature engineering, training, tuning and model persistence."""
