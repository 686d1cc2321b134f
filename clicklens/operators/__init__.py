"""DataFrame-to-DataFrame operators: locating, counting, ranking, recommending."""
