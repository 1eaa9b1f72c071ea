"""DataFrame -> DataFrame operators of the recommender, grouped by topic."""
