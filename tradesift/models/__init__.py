"""Model training and inference for trade records."""
