"""Model training, hyperparameter search, prediction, error analysis and forecasting."""
