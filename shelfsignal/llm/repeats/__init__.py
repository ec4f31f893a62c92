"""Exact substring deduplication across the corpus, using suffix sorting over a prefix-free parse."""

from shelfsignal.llm.repeats.removal import RepeatSettings, remove_repeats

__all__ = ["RepeatSettings", "remove_repeats"]
