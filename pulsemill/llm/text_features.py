"""Feature extraction for the quality classifier: style features and a hashed bag of words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from pulsemill.llm import batches

# Word shapes as RE2 patterns. Each feature is the fraction of a text's words that match.
_WORD_SHAPE_PATTERNS = {
    "plain": r"^\p{P}?[\p{L}\p{M}]+\p{P}?$",
    "shouted": r"\p{Lu}\p{Lu}",
    "capitalised": r"^\p{Lu}",
    "with_digit": r"\p{N}",
    "with_symbol": r"[\p{S}#*%&@\\_]",
    "without_letter": r"^\P{L}+$",
    "piled_up_signs": r"[\p{P}\p{S}]{2}",
    "ends_sentence": r"[.!?]$",
    "ends_clause": r"[,;:]$",
}
STYLE_FEATURES = (
    *_WORD_SHAPE_PATTERNS,
    "word_length",
    "equals_previous",
    "repeated_words",
    "repeated_triples",
    "log_words",
)
WORD_BUCKETS = 256
N_FEATURES = len(STYLE_FEATURES) + WORD_BUCKETS

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, computed over the full text.

    Each row holds the `STYLE_FEATURES`, then the square root of the relative word frequency in each
    hash bucket. A text without words produces a row of zeros.
    """
    word_lists = batches.split_on_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    vocabulary = words.dictionary
    word_ids = words.indices.to_numpy()
    n_words = pc.list_value_length(word_lists).to_numpy()
    text_ids = np.repeat(np.arange(len(texts)), n_words)
    divisor = np.maximum(n_words, 1)

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, word_values, len(texts)) / divisor

    def expand_to_words(vocabulary_values: pa.Array) -> np.ndarray:
        return vocabulary_values.to_numpy(zero_copy_only=False)[word_ids]

    equals_previous = np.zeros(len(word_ids), bool)
    equals_previous[1:] = (word_ids[1:] == word_ids[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    style_features = [
        *(
            mean_per_text(
                expand_to_words(pc.match_substring_regex(vocabulary, pattern))
            )
            for pattern in _WORD_SHAPE_PATTERNS.values()
        ),
        mean_per_text(np.log1p(expand_to_words(pc.utf8_length(vocabulary)))),
        mean_per_text(equals_previous),
        _count_repeated_ngrams(word_ids, text_ids, 1, len(texts)) / divisor,
        _count_repeated_ngrams(word_ids, text_ids, 3, len(texts)) / divisor,
        np.log1p(n_words),
    ]

    normalised_words = pc.utf8_trim(pc.utf8_lower(vocabulary), ".,;:!?\"'()").cast(
        pa.large_binary()
    )
    buckets = (
        np.fromiter(
            map(xxh32_intdigest, batches.to_python_list(normalised_words)), np.int64
        )
        % WORD_BUCKETS
    )
    bucket_counts = np.bincount(
        text_ids * WORD_BUCKETS + buckets[word_ids], None, len(texts) * WORD_BUCKETS
    )
    frequencies = bucket_counts.reshape(-1, WORD_BUCKETS) / divisor[:, None]
    return np.column_stack([*style_features, np.sqrt(frequencies)]).astype(np.float32)


def _count_repeated_ngrams(
    word_ids: np.ndarray, text_ids: np.ndarray, ngram_size: int, n_texts: int
) -> np.ndarray:
    """Count, for each text, the word n-grams that duplicate an earlier one in the same text."""
    starts = np.flatnonzero(
        text_ids[ngram_size - 1 :] == text_ids[: max(len(text_ids) - ngram_size + 1, 0)]
    )
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(ngram_size):
        hashes = (
            hashes + word_ids[starts + offset].astype(np.uint64)
        ) * _HASH_MULTIPLIER
    text_id_bits = np.uint64(max(n_texts, 1).bit_length())
    hash_bits = np.uint64(64) - text_id_bits
    keys = np.sort(
        text_ids[starts].astype(np.uint64) << hash_bits | hashes >> text_id_bits
    )
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> hash_bits).astype(int), None, n_texts
    )
