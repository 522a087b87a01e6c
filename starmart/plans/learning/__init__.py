"""Models that impute missing values which cleaning can only label, and that cluster titles by content."""
