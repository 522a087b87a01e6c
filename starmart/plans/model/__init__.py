"""Build the star schema and denormalize it into wide tables."""
