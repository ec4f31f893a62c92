"""Pack tokenized documents into training sequences using non-negative least squares over their lengths."""

from shelfsignal.llm.packing.sequences import (
    PackingSettings,
    assemble_sequences,
    pack_documents,
)

__all__ = ["PackingSettings", "assemble_sequences", "pack_documents"]
