"""A positional inverted index with phrase and proximity search, built with DataFrame operations only.

Postings are materialized without shuffling the documents, and no posting list is ever collected. A search
starts from the postings of each phrase's rarest term, shifts them by that term's offset, and intersects them
with those of the second rarest term and then the rest. Each intersection reads only the postings of its own terms
in the remaining candidate documents, so the long posting lists of common terms are filtered rather than shuffled.

Terms are runs of digits, letters a-z and non-ASCII characters, after ASCII lowercasing. A null text has no terms.
Documents are keyed by both id and text, so null and duplicate ids are safe, and identical rows match once.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscan.llm.columns import document_key, null_to_empty
from ledgerscan.plans.skew import broadcast_if_small
from ledgerscan.sources.scratch import materialize, materialize_result

_TERM = r"[0-9a-z\x{80}-\x{10FFFF}]+"

# Sentinel term appended to every document. Its position equals the document's word count.
_END = ""


def terms(text: Column | str) -> Column:
    """Tokenize a text into an array of index terms."""
    lowercased = F.translate(
        null_to_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_TERM), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """A materialized postings table of ``doc_id, doc_key, position, term``. Positions are zero-based word offsets."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, vocabulary: DataFrame | None = None
    ) -> "PositionalIndex":
        """Index all terms or, to save space, only those in ``vocabulary`` (``term``). Other terms will never match."""
        words = F.posexplode_outer(F.concat(terms("text"), F.array(F.lit(_END)))).alias(
            "position", "term"
        )
        postings = docs.select(
            "doc_id", document_key().alias("doc_key"), "text"
        ).select("doc_id", "doc_key", words)
        if vocabulary is not None:
            sentinel = docs.sparkSession.range(1, numPartitions=1).select(F.lit(_END))
            postings = _filter_postings(
                postings, vocabulary.select("term").union(sentinel), "term"
            )
        return cls(materialize(postings, "postings"))

    def lengths(self) -> DataFrame:
        """Return ``doc_id, doc_key, n_words`` for every indexed row."""
        sentinels = self.postings.filter(F.col("term") == _END)
        return sentinels.select(
            "doc_id", "doc_key", F.col("position").cast("long").alias("n_words")
        )

    def find(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``phrase_id, doc_id, doc_key, start, end`` (exclusive) for each occurrence of each phrase.

        ``phrases`` is a materialized table with a unique ``phrase_id`` and ``words``. Each word may be up to ``slop``
        positions from its expected position relative to the phrase's rarest word; 0 requires an exact match.
        """
        if slop < 0:
            raise ValueError("The slop can't be negative")
        return materialize_result(
            phrases.sparkSession, lambda: self._find(phrases, slop), "phrase-matches"
        )

    def _find(self, phrases: DataFrame, slop: int) -> DataFrame:
        ranked_terms = materialize(self._rank_terms(phrases), "phrase-terms")
        rarest = ranked_terms.filter(F.col("rank") == 0)
        candidates = self.postings.join(broadcast_if_small(rarest), "term").select(
            "phrase_id",
            "doc_id",
            "doc_key",
            (F.col("position") - F.col("offset")).alias("origin"),
        )
        next_rarest = ranked_terms.filter(
            F.col("rank") == F.least(F.lit(1), F.col("length") - 1)
        )
        pairs = _intersect_postings(
            candidates,
            next_rarest,
            _filter_postings(self.postings, next_rarest, "term"),
            slop,
        )
        candidates = materialize(
            pairs.select(candidates.columns).distinct(), "phrase-candidates"
        )
        return (
            _intersect_postings(
                candidates,
                ranked_terms,
                _filter_postings(self.postings, candidates, "doc_key"),
                slop,
            )
            .groupBy(*candidates.columns, "length")
            .agg(
                F.size(F.collect_set("offset")).alias("found"),
                F.min("position").alias("start"),
                (F.max("position") + 1).alias("end"),
            )
            .filter(F.col("found") == F.col("length"))
            .select("phrase_id", "doc_id", "doc_key", "start", "end")
        )

    def _rank_terms(self, phrases: DataFrame) -> DataFrame:
        """Return ``phrase_id, length, rank, offset, term``, ranked rarest first. Skip phrases with unindexed terms."""
        exploded_words = F.posexplode("words").alias("offset", "term")
        words = phrases.select(
            "phrase_id", F.size("words").alias("length"), exploded_words
        )
        frequencies = (
            _filter_postings(self.postings, words, "term")
            .groupBy("term")
            .agg(F.count("*").alias("frequency"))
        )
        return (
            words.join(
                broadcast_if_small(materialize(frequencies, "term-frequencies")), "term"
            )
            .groupBy("phrase_id", "length")
            .agg(
                F.array_sort(
                    F.collect_list(F.struct("frequency", "offset", "term"))
                ).alias("by_rarity")
            )
            .filter(F.size("by_rarity") == F.col("length"))
            .select(
                "phrase_id", "length", F.posexplode("by_rarity").alias("rank", "word")
            )
            .select("phrase_id", "length", "rank", "word.offset", "word.term")
        )


def _filter_postings(
    postings: DataFrame, filter_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the postings whose ``join_key`` value appears in ``filter_df``."""
    distinct_keys = materialize(filter_df.select(join_key).distinct(), "wanted-values")
    return postings.join(broadcast_if_small(distinct_keys), join_key, "left_semi")


def _intersect_postings(
    candidates: DataFrame, words: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Return one row per candidate, phrase word and allowed position that has a matching posting."""
    tolerance = F.when(F.col("rank") == 0, 0).otherwise(slop)
    expected = F.col("origin") + F.col("offset")
    return (
        candidates.join(broadcast_if_small(words), "phrase_id")
        .withColumn(
            "position",
            (
                F.explode(F.sequence(expected - tolerance, expected + tolerance))
                if slop
                else expected
            ),
        )
        .join(postings.drop("doc_id"), ["doc_key", "position", "term"], "left_semi")
    )
