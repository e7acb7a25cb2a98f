"""ML models for the film catalogue: the rating forest model, its experiments and the profit classifier."""
