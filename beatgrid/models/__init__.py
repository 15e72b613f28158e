"""Count models: Poisson and quantile gradient-boosted trees on Spark."""
