"""Preparation of text corpora for model training: one module per operator."""
