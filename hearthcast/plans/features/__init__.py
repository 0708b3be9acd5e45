"""Feature engineering steps that build the model training tables."""
