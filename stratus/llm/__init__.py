"""Operators that prepare web-scale text and vectors for training language models."""
