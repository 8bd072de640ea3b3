"""Language-agnostic, document-level statistics that distinguish prose from low-quality text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerscan.llm.batches import Tokens, find_run_starts

# Each pattern defines one statistic: the fraction of a text's words that match it.
_WORD_PATTERNS = {
    "plain": r"^[\pL\pM]+$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "shouted": r"\p{Lu}{2}",
    "numeric": r"\pN",
    "symbolic": r"[\pS#%&*@\\_]",
    "letterless": r"^[^\pL\pN]+$",
    "overpunctuated": r"[\pP\pS]{2}",
    "sentence_end": r"[.!?。]$",
    "short": r"^[\pL\pM]{1,3}$",
}

STATISTICS = (
    *_WORD_PATTERNS,
    "log_words",
    "log_word_length",
    "line_breaks",
    "stutter",
    "repeated_words",
    "top_word",
    "repeated_trigrams",
    "top_trigram",
)

# Smoothing term added to the word count in each ratio, to avoid extreme values for very short texts.
_PADDING_WORDS = 4

_ROW_SHIFT = 44


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text, for up to a million texts. Null or empty texts get zeros."""
    tokens = Tokens.of(texts)
    word_counts = tokens.lengths - 1
    smoothed_counts = word_counts + _PADDING_WORDS

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return tokens.total(word_values.to_numpy(zero_copy_only=False)[tokens.codes])

    match_counts = [
        sum_per_text(pc.match_substring_regex(tokens.vocabulary, pattern))
        for pattern in _WORD_PATTERNS.values()
    ]
    unigrams, _, trigrams = tokens.ngram_keys(3)
    return np.column_stack(
        [
            *(count / smoothed_counts for count in match_counts),
            np.log1p(word_counts),
            np.log1p(
                sum_per_text(pc.utf8_length(tokens.vocabulary))
                / np.maximum(word_counts, 1)
            ),
            np.log1p(
                pc.count_substring(texts, "\n").fill_null(0).to_numpy()
                / smoothed_counts
            ),
            tokens.total(tokens.codes == tokens.preceding(tokens.codes, -1))
            / smoothed_counts,
            *(
                count / smoothed_counts
                for keys in (unigrams, trigrams)
                for count in _count_repeats(tokens, keys)
            ),
        ]
    )


def _count_repeats(tokens: Tokens, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total number of duplicate keys and the number of duplicates of its most frequent key."""
    keys_by_text = np.sort(
        tokens.owners().astype(np.uint64) << _ROW_SHIFT | keys >> (64 - _ROW_SHIFT)
    )
    run_starts = find_run_starts(keys_by_text)
    repeats = np.diff(run_starts, append=len(keys)) - 1
    text_starts = np.searchsorted(run_starts, tokens.starts)
    return np.add.reduceat(repeats, text_starts), np.maximum.reduceat(
        repeats, text_starts
    )
