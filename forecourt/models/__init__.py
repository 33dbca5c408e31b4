"""Model training, tuning and evaluation, feature selection, and prediction explanations."""
