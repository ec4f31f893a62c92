"""Near-duplicate detection using SimHash fingerprints and pivot distance tables."""

from shelfsignal.llm.simhash.classes import (
    SimHashSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)

__all__ = ["SimHashSettings", "drop_near_duplicates", "near_duplicate_classes"]
