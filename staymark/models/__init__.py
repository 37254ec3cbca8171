"""Model training, tuning, persistence and explainability."""
