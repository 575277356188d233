"""Classifiers, implemented as transformers that read the ``features`` array column and add ``probability``."""
