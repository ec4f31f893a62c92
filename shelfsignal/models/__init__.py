"""Classifiers that predict likes, and the Spark jobs that fit and apply them."""
