"""Lexicon-based scoring of abusive terms, weighted by edit distance and surrounding context."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerscan.llm.batches import Tokens, find_run_starts
from ledgerscan.llm.fuzzy_trie import FuzzyTrie

# A single-line quotation, and the private-use characters used as its opening and closing marker tokens.
_QUOTATION_PATTERN = '["“„«]([^"“”„«»\\n]*)["“”»]'
_OPEN, _CLOSE = "\ue000", "\ue001"

# Word delimiters, and characters trimmed from both ends of a word.
_SEPARATORS = '.,;:?/|\\()[]{}<>="_-'
_TRIM_CHARS = string.punctuation + "“”„«»‘’…¡¿"

# Maps leetspeak characters to the letters they replace.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

# Cue words for direct address and reported speech in English, French, German and Spanish.
ADDRESSING_WORDS = (
    "you",
    "your",
    "you're",
    "yourself",
    "tu",
    "toi",
    "vous",
    "dich",
    "dir",
    "bist",
    "eres",
    "usted",
)
REPORTING_WORDS = (
    "said",
    "says",
    "called",
    "wrote",
    "quoted",
    "word",
    "term",
    "slur",
    "dit",
    "sagte",
    "dijo",
)


def tokenize_normalized(texts: pa.Array) -> Tokens:
    """Tokenize and lowercase texts, strip punctuation, decode leetspeak and wrap quotations in marker tokens."""
    marked = pc.replace_substring_regex(
        texts.cast(pa.string()).fill_null(""),
        _QUOTATION_PATTERN,
        f" {_OPEN} \\1 {_CLOSE} ",
    )
    _, offsets, data = marked.buffers()
    delimited = data.to_pybytes().translate(
        bytes.maketrans(_SEPARATORS.encode(), b" " * len(_SEPARATORS))
    )
    tokens = Tokens.of(
        pa.StringArray.from_buffers(
            len(marked), offsets, pa.py_buffer(delimited), offset=marked.offset
        )
    )
    words = pc.utf8_trim(pc.utf8_lower(tokens.vocabulary), _TRIM_CHARS)
    is_obfuscated = pc.invert(
        pc.or_(pc.utf8_is_alpha(words), pc.utf8_is_numeric(words))
    )
    decoded = words.filter(is_obfuscated)
    for symbol, letter in _LEETSPEAK_MAP.items():
        decoded = pc.replace_substring(decoded, symbol, letter)
    normalized = pc.replace_with_mask(words, is_obfuscated, decoded).dictionary_encode()
    return Tokens(
        normalized.dictionary,
        normalized.indices.to_numpy()[tokens.codes],
        tokens.offsets,
    )


@dataclass(frozen=True)
class ContextRules:
    """Weight multipliers for terms in quotations, reported speech or direct address.

    A term is reported if it follows a reporting word within ``cue_words`` tokens, and addressed if an addressing
    word is within that distance on either side. Direct address applies only outside quotations and reported
    speech. Term weights are summed within passages of ``passage_words`` tokens.
    """

    quoted: float = 0.2
    reported: float = 0.4
    addressed: float = 1.5
    cue_words: int = 4
    passage_words: int = 256

    def factors(
        self, tokens: Tokens, positions: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the multiplier for the token at each of ``positions``; ``rows`` holds each token's text index."""
        text_start = tokens.offsets[rows]
        text_end = tokens.offsets[rows + 1]
        window_start = np.maximum(positions - self.cue_words, text_start)
        window_end = np.minimum(positions + self.cue_words + 1, text_end)

        def count_cues(
            words: tuple[str, ...], start: np.ndarray, end: np.ndarray
        ) -> np.ndarray:
            is_cue = pc.is_in(tokens.vocabulary, pa.array(words)).to_numpy(
                zero_copy_only=False
            )
            cue_positions = np.flatnonzero(is_cue[tokens.codes])
            return np.searchsorted(cue_positions, end) - np.searchsorted(
                cue_positions, start
            )

        conditions = [
            count_cues((_OPEN,), text_start, positions)
            > count_cues((_CLOSE,), text_start, positions),
            count_cues(REPORTING_WORDS, window_start, positions) > 0,
            count_cues(ADDRESSING_WORDS, window_start, window_end) > 0,
        ]
        return np.select(conditions, [self.quoted, self.reported, self.addressed], 1.0)


@dataclass(frozen=True)
class Lexicon:
    """Terms, their ``weights`` by term id and edit distance, and an allowlist of similar but ``ordinary`` words."""

    trie: FuzzyTrie
    weights: np.ndarray
    ordinary: pa.Array
    context: ContextRules

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's highest passage score, counting each term once per passage at its maximum weight."""
        tokens = tokenize_normalized(texts)
        term_ids, edit_distances = self.trie.nearest(tokens.vocabulary)
        is_match = (term_ids >= 0) & ~pc.is_in(
            tokens.vocabulary, self.ordinary
        ).to_numpy(zero_copy_only=False)
        positions = np.flatnonzero(is_match[tokens.codes])
        rows = np.searchsorted(tokens.offsets, positions, side="right") - 1
        codes = tokens.codes[positions]
        term_ids = term_ids[codes]
        weights = self.weights[term_ids, edit_distances[codes]] * self.context.factors(
            tokens, positions, rows
        )
        max_scores = np.zeros(len(texts))
        # Passages overlap by half, so nearby terms always share at least one passage.
        for shift in (0, self.context.passage_words // 2):
            passage_ids = (
                positions - tokens.starts[rows] + shift
            ) // self.context.passage_words
            sort_order = np.lexsort((-weights, term_ids, passage_ids, rows))
            deduped = sort_order[
                find_run_starts(
                    rows[sort_order], passage_ids[sort_order], term_ids[sort_order]
                )
            ]
            passage_starts = find_run_starts(rows[deduped], passage_ids[deduped])
            np.maximum.at(
                max_scores,
                rows[deduped[passage_starts]],
                np.add.reduceat(weights[deduped], passage_starts),
            )
        return max_scores
