"""Feature preparation, classifiers, matrix factorisation and their metrics."""
