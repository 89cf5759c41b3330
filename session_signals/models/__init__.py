"""Text classifiers and models trained on stored articles and scores."""
