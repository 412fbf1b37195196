"""DataFrame-in, DataFrame-out operations: feature store, clustering, recommendations,
ratings, collaborative filtering, accounts and audio."""
