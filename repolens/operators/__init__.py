"""DataFrame-to-DataFrame operators: subsets, ratings, splits, models, graph."""
