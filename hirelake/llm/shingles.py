"""Convert texts to sorted sets of hashed word shingles, and those sets to count vectors."""

import numpy as np
from xxhash import xxh3_64_intdigest

from hirelake.llm.batches import mix_hashes

# At this load factor, unrelated sets stay well below the overlap required for a similarity of 0.75.
SHINGLES_PER_GROUP = 4
MIN_GROUPS = 64


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of the text's `width`-word shingles.

    A text with fewer words forms a single shingle, or none if it has no words. Only ASCII letters
    are lowercased.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    shingle_count = max(len(word_hashes) - width + 1, 1)
    hashes = word_hashes[:shingle_count]
    for shift in range(1, min(width, len(word_hashes))):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[shift : shift + shingle_count]
        )
    hashes = np.sort(mix_hashes(hashes).view(np.int64))
    return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))


def count_vector(shingles: np.ndarray) -> bytes:
    """Return the number of shingles in each group, as one byte per group.

    Shingles are grouped by the low bits of their hash, and larger sets use more groups. Summing the
    two halves of a vector therefore gives the vector for half as many groups.
    """
    group_count = MIN_GROUPS
    while group_count * SHINGLES_PER_GROUP < len(shingles):
        group_count *= 2
    while (
        counts := np.bincount(shingles & (group_count - 1), minlength=group_count)
    ).max() > 255:
        group_count *= 2
    return counts.astype(np.uint8).tobytes()
