"""Model jobs on Spark ML: the rating recommender and the delay classifier."""
