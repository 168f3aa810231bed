"""Training and scoring: boosting, cross-validation and hyperparameter search built on MLlib estimators."""
