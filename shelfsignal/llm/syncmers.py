"""Document fingerprints made of closed syncmers (Edgar, 2021), in built-in functions only.

A k-mer is a run of k tokens. It is a closed syncmer if, of the s-mers inside it, the one with the smallest hash is
the first or the last. That depends on the k-mer alone, so a passage has the same anchors wherever it is pasted.
Any k - s consecutive k-mers include a syncmer, so no shared passage of 2k - s - 1 tokens goes unnoticed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shelfsignal.llm.expressions import (
    find_all,
    hex64,
    indices,
    let,
    window_at,
    map_sliding_windows,
)

# Thai, kana and Han are written without spaces, so each of their characters is a token. Elsewhere a word is.
_UNSPACED_SCRIPT_RANGES = r"฀-๿぀-ヿ㐀-鿿"
WORD_TOKENS = rf"[^\x20\x09-\x0D{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
CHARACTER_TOKENS = r"(?s)."


@dataclass(frozen=True)
class Syncmers:
    """A way of choosing anchors, which keeps about 2 / (k - s + 1) of a text's k-mers."""

    k: int = 5
    s: int = 2
    token_pattern: str = WORD_TOKENS

    def __post_init__(self):
        if not 1 <= self.s <= self.k - 2:
            raise ValueError(
                "s must lie between 1 and k - 2, or every k-mer would be chosen"
            )

    def anchors(self, text: Column | str) -> Column:
        """The text's syncmers in order, each as its token ``position`` and the ``hash`` of its k-mer.

        An edge that ties for the smallest hash counts as smallest. A text too short to hold a syncmer gets one
        anchor for all its tokens, and a null or blank text gets none.
        """
        return let(find_all(text, self.token_pattern), self._anchors_of_tokens)

    def _anchors_of_tokens(self, tokens: Column) -> Column:
        def anchor(position: Column, *content: Column) -> Column:
            return struct(position.alias("position"), xxhash64(*content).alias("hash"))

        def anchors_at(starts: Column) -> Column:
            chosen = transform(
                starts, lambda start: anchor(start, *window_at(tokens, start, self.k))
            )
            is_too_short = (size(starts) == 0) & (size(tokens) > 0)
            return when(is_too_short, array(anchor(lit(0), tokens))).otherwise(chosen)

        return let(
            let(map_sliding_windows(tokens, self.s, xxhash64), self._syncmer_starts),
            anchors_at,
        )

    def _syncmer_starts(self, smer_hashes: Column) -> Column:
        def is_closed(start: Column) -> Column:
            first, *inner, last = window_at(smer_hashes, start, self.k - self.s + 1)
            return least(first, last) <= (least(*inner) if len(inner) > 1 else inner[0])

        return F.filter(indices(size(smer_hashes) - (self.k - self.s)), is_closed)


def anchor_set(anchors: Column) -> Column:
    """The distinct hashes of a text's anchors, in order of first appearance."""
    return array_distinct(anchors["hash"])


def anchor_digest(anchors: Column) -> Column:
    """Sixteen hex digits that stand for all anchors, for comparing fingerprints for equality."""
    return hex64(xxhash64(anchors))


def jaccard_similarity(left_set: Column, right_set: Column) -> Column:
    """The Jaccard similarity of two anchor sets; 1 for two texts without tokens."""
    total = size(left_set) + size(right_set)
    shared = size(array_intersect(left_set, right_set))
    return let(shared, lambda both: coalesce(try_divide(both, total - both), lit(1.0)))


def fingerprint_documents(
    docs: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """doc_id and ``anchors`` for every row of ``docs``, repeated ones included. Other columns are ignored."""
    return docs.select("doc_id", syncmers.anchors("text").alias("anchors"))


def match_earlier_documents(fingerprints: DataFrame, min_anchors: int = 3) -> DataFrame:
    """Locate passages that a document shares with one of smaller doc_id.

    Each anchor is compared with its first occurrence in the corpus only, so a common passage costs a row for each
    use and not one for each pair. Anchors that agree on ``source_id`` and ``shift`` (the position here minus the
    position there) make a match, returned with its ``first_position``, ``last_position`` and ``n_anchors``.
    """
    anchors = fingerprints.where(col("doc_id").isNotNull()).select(
        "doc_id", inline("anchors")
    )
    first_use = F.min(struct("doc_id", "position")).alias("origin")
    origins = anchors.groupBy("hash").agg(first_use, count("*").alias("n"))
    shift = col("position") - col("origin.position")
    return (
        anchors.join(origins.where(col("n") > 1), "hash")
        .where(col("origin.doc_id") < col("doc_id"))
        .groupBy(
            "doc_id", col("origin.doc_id").alias("source_id"), shift.alias("shift")
        )
        .agg(
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
            count("*").alias("n_anchors"),
        )
        .where(col("n_anchors") >= min_anchors)
    )
