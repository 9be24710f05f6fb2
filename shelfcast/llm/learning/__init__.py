"""Text classifiers and the size-limited samples of labeled text used to train them."""
