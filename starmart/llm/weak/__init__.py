"""Quality and toxicity classifiers trained by weak supervision from noisy labeling functions."""
