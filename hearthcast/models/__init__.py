"""Price models, evaluation metrics and hyperparameter tuning."""
