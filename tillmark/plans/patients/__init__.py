"""Patient screening jobs: exploratory analysis, clustering and diagnosis prediction."""
