"""Replacing personal data by keyed surrogates, in built-in functions only."""

from shelfsignal.llm.pii.rewriting import pseudonymize, pseudonymize_with_counts

__all__ = ["pseudonymize", "pseudonymize_with_counts"]
