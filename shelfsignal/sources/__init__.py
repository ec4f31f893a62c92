"""Readers and writers for inputs, outputs and intermediate tables."""
