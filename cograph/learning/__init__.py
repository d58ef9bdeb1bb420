"""Machine learning models for ratings and links. Training saves a model to a new path; scoring loads it from there."""
