"""Fitted transformers for cleaning, scaling, feature selection, segmentation and principal components."""
