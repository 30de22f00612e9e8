"""Panel preprocessing for modeling: holdouts, folds, scaling and encoding."""
