"""64-bit SimHash fingerprints (Charikar, 2002) over word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shelfsignal.llm.arrays import iter_utf8_bytes

HASH_SEED = 42
# Count set bits for this many shingles at a time so the 16-bit counters cannot overflow.
SHINGLE_BATCH_SIZE = 1 << 15


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a bitwise majority vote over the shingles' XXH64 hashes. Ties give a 0 bit.

    On bytes, ``lower`` and ``split`` handle only ASCII letters and whitespace. A text with fewer than
    ``shingle_words`` words is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def simhash(text: Column | str, shingle_words: int) -> Column:
    """Apply ``compute_simhash`` to a text column and return a long column. Nulls are treated as empty strings."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text, shingle_words) for text in iter_utf8_bytes(texts)],
            pa.int64(),
        )

    return arrow_udf(hash_batch, "long")(text)
