"""Learning curves for boosted models trained with early stopping on a validation metric."""
