"""Text toxicity scoring with a factorization machine over hashed terms."""

from shelfsignal.llm.toxicity.classifier import (
    THRESHOLD,
    ToxicityModel,
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
)

__all__ = [
    "THRESHOLD",
    "ToxicityModel",
    "ToxicitySettings",
    "drop_toxic",
    "fit_toxicity",
]
