"""A toxicity classifier based on a learned lexicon, with fuzzy matching and context weighting.

Spark computes each word's document frequency in toxic and clean examples. Words that occur mostly in toxic
examples become terms in a trie, which Levenshtein automata search for misspellings (``fuzzy_trie``). The
examples also determine which fuzzy matches are benign words, and the precision of the rest. Context windows
down-weight quoted and reported terms and up-weight those aimed at the reader (``lexicon``). A text takes the
score of its most toxic passage, which isotonic calibration converts to a probability.

Scores depend only on the text, so identical texts tie. Null or empty texts score like texts with no matches.
Duplicate labelled texts count as one example. Without toxic examples, every score is 0.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscan.llm.batches import (
    COUNTED_SLICE_BYTES,
    map_slices,
    find_run_starts,
    make_text_udf,
)
from ledgerscan.llm.fuzzy_trie import MAX_EDITS, FuzzyTrie
from ledgerscan.llm.lexicon import ContextRules, Lexicon, tokenize_normalized
from ledgerscan.llm.training import MAX_EXAMPLES, Isotonic, sample_labelled_examples
from ledgerscan.plans.skew import broadcast_if_small
from ledgerscan.sources.scratch import materialize, scratch_scope

# Minimum number and fraction of the examples containing a term that must be toxic.
_MIN_TOXIC_EXAMPLES = 3
_MIN_PRECISION = 0.7

# Attribution sums to 1 per toxic example, so there are at most 1 / _MIN_ATTRIBUTION terms per example.
_MIN_ATTRIBUTION = 0.5

# A fuzzy match needs at least this many clean examples to count as benign. The most frequent benign words are
# allowlisted; the rest lower the weight of their term's misspellings instead.
_MIN_ORDINARY_EXAMPLES = 2
_MAX_ORDINARY_WORDS = 50_000

# The per-edit multiplier on a term's weight, and the evidence value that maps to a raw score of 0.5.
_EDIT_DISCOUNT = 0.8
_HALF_SATURATION_EVIDENCE = 10.0

# Automata run once per distinct word in a slice, so large slices amortize the cost.
_SCORED_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier whose size is bounded by the number of training examples."""

    lexicon: Lexicon
    calibration: Isotonic

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text as a whole is toxic."""
        return make_text_udf(self._score_texts, "double", _SCORED_SLICE_BYTES)(text)

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.calibration(_compute_raw_scores(self.lexicon, texts)))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    context: ContextRules = ContextRules(),
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit on up to ``max_examples`` documents marked toxic (1) or clean (0) in ``labels`` (``doc_id, label``)."""
    with scratch_scope():
        deduplicated = (
            sample_labelled_examples(docs, labels, max_examples)
            .select("text", "label")
            .distinct()
        )
        examples = materialize(deduplicated, "toxicity-examples")
        num_toxic, total = examples.agg(F.sum("label"), F.count("*")).first()
        words = materialize(_compute_document_frequencies(examples), "toxicity-words")
        lexicon = _fit_term_weights(
            _select_terms(examples, words),
            words,
            ((num_toxic or 0) + 1) / (total + 2),
            context,
        )
        if not num_toxic:
            return ToxicityModel(lexicon, Isotonic.constant(0.0))
        raw_score = make_text_udf(
            lambda texts: pa.array(_compute_raw_scores(lexicon, texts)),
            "double",
            _SCORED_SLICE_BYTES,
        )("text")
        return ToxicityModel(
            lexicon, Isotonic.fit(examples.select("label", raw_score.alias("raw")))
        )


def _compute_raw_scores(lexicon: Lexicon, texts: pa.Array) -> np.ndarray:
    evidence = lexicon.evidence(texts)
    return evidence / (evidence + _HALF_SATURATION_EVIDENCE)


def _extract_distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, and the row indices and codes of each text's distinct words containing a letter."""
    tokens = tokenize_normalized(texts)
    pairs = np.sort(tokens.owners() << 32 | tokens.codes)
    rows, codes = np.divmod(pairs[find_run_starts(pairs)], 1 << 32)
    has_letter = pc.match_substring_regex(tokens.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )[codes]
    return tokens.vocabulary, rows[has_letter], codes[has_letter]


def _compute_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the toxic and clean examples containing each word, returning ``word, toxic, clean``."""

    def count_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vocabulary, rows, codes = _extract_distinct_words(batch["text"])
        bin_indices = 2 * codes + batch["label"].to_numpy()[rows]
        clean_counts, toxic_counts = (
            np.bincount(bin_indices, minlength=2 * len(vocabulary)).reshape(-1, 2).T
        )
        yield pa.record_batch(
            {"word": vocabulary, "toxic": toxic_counts, "clean": clean_counts}
        )

    partial_counts = map_slices(
        examples,
        count_words,
        "word string, toxic long, clean long",
        COUNTED_SLICE_BYTES,
    )
    return partial_counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _select_terms(examples: DataFrame, words: DataFrame) -> list[tuple[str, int, int]]:
    """Return the lexicon terms with their toxic and clean example counts, in descending order of toxic count.

    A rare word may occur only in toxic examples by chance, or because they are near-duplicates. Each toxic example
    therefore splits one unit of attribution among its candidates by frequency, and low-scoring words are dropped.
    """

    def list_words(texts: pa.Array) -> pa.Array:
        vocabulary, rows, codes = _extract_distinct_words(texts)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, vocabulary.take(codes))

    toxic = F.col("toxic")
    candidates = words.filter(
        (toxic >= _MIN_TOXIC_EXAMPLES)
        & (toxic >= _MIN_PRECISION * (toxic + F.col("clean")))
    )
    example_words = examples.filter(F.col("label") == 1).select(
        F.xxhash64("text").alias("example"),
        make_text_udf(list_words, "array<string>")("text").alias("words"),
    )
    terms = (
        example_words.select("example", F.explode_outer("words").alias("word"))
        .join(broadcast_if_small(candidates), "word")
        .withColumn("blame", toxic / F.sum(toxic).over(Window.partitionBy("example")))
        .groupBy("word", "toxic", "clean")
        .agg(F.round(F.sum("blame"), 6).alias("blame"))
        .filter(F.col("blame") >= _MIN_ATTRIBUTION)
        .drop("blame")
    )
    return sorted(map(tuple, terms.collect()), key=lambda term: (-term[1], term[0]))


def _fit_term_weights(
    terms: Sequence[tuple[str, int, int]],
    words: DataFrame,
    base_rate: float,
    context: ContextRules,
) -> Lexicon:
    """Weight each term, at each edit distance, by how much it raises the log odds that a text is toxic."""
    trie = FuzzyTrie([word for word, _, _ in terms])

    def match_terms(spellings: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            trie.nearest(spellings.cast(pa.string())), ["term", "edits"]
        )

    matched = words.withColumn(
        "match", make_text_udf(match_terms, "struct<term: long, edits: long>")("word")
    )
    spellings = materialize(
        matched.select(*words.columns, "match.*"), "toxicity-spellings"
    ).filter("term >= 0")
    allowlist = (
        spellings.filter(
            (F.col("edits") > 0)
            & (F.col("clean") >= F.greatest("toxic", F.lit(_MIN_ORDINARY_EXAMPLES)))
        )
        .orderBy(F.desc("clean"), "word")
        .limit(_MAX_ORDINARY_WORDS)
        .select("word")
    )
    match_counts = (
        spellings.join(F.broadcast(allowlist), "word", "left_anti")
        .groupBy("term", "edits")
        .sum("toxic", "clean")
    )
    toxic_counts, clean_counts = np.zeros((2, len(terms), MAX_EDITS + 1))
    for term, edits, *counts in match_counts.collect():
        toxic_counts[term, edits], clean_counts[term, edits] = counts
    # A pseudocount of 1 smooths each term toward the base rate, and its misspellings toward the exact match.
    exact_precision = (toxic_counts[:, :1] + base_rate) / (
        toxic_counts[:, :1] + clean_counts[:, :1] + 1
    )
    precision = np.minimum(
        (toxic_counts + exact_precision) / (toxic_counts + clean_counts + 1),
        exact_precision,
    )
    log_odds_ratio = np.log(precision / (1 - precision)) - np.log(
        base_rate / (1 - base_rate)
    )
    weights = np.maximum(log_odds_ratio, 0) * _EDIT_DISCOUNT ** np.arange(MAX_EDITS + 1)
    return Lexicon(
        trie,
        weights,
        pa.array([row.word for row in allowlist.collect()], pa.string()),
        context,
    )
