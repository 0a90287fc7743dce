"""DataFrame-to-DataFrame operators of fare preparation, training and evaluation."""
