"""Models trained on ratings: matrix factorization, baselines and clustering."""
