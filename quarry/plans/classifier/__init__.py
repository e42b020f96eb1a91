"""The message classifier: grid search, training, persistence and prediction."""
