"""DataFrame transformations. They contain the data logic and never modify stored tables."""
