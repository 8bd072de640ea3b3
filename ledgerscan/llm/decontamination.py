"""Detect benchmark contamination in training documents, using only DataFrame operations.

Each word n-gram of a benchmark item is a phrase, and an item shorter than n words is a single phrase. The
distinct phrases are looked up in a positional inverted index of the documents (``inverted_index``).

Items and documents with null text or no words match nothing. Duplicate items count once. An item with a null
id still marks documents as contaminated, but is omitted from the report's ``items``. Every input row gets a
result, including duplicate rows and rows with a null or duplicate id. An empty benchmark leaves all documents
clean. Extra columns are ignored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscan.llm.columns import (
    document_key,
    with_surrogate_key,
    pack_row,
    unpack_row,
)
from ledgerscan.llm.inverted_index import PositionalIndex, terms
from ledgerscan.plans.skew import broadcast_if_small
from ledgerscan.sources.scratch import materialize


class Contamination:
    """Eagerly computed n-gram matches between ``docs`` and ``benchmark`` (``item_id, text``).

    ``slop`` allows an n-gram to match when its words are displaced by up to that many positions.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        window_words: int = 10,
        slop: int = 0,
    ):
        if window_words < 1:
            raise ValueError("A window must have at least one word")
        self._docs = docs
        items = benchmark.select("item_id", terms("text").alias("words")).filter(
            F.size("words") > 0
        )
        starts = F.sequence(
            F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
        )
        ngrams = F.transform(
            starts, lambda start: F.slice("words", start, window_words)
        )
        self._windows = materialize(
            items.select("item_id", F.explode(ngrams).alias("words")), "item-windows"
        )
        self._phrases = materialize(
            with_surrogate_key(
                self._windows.select("words").distinct(), "words", "phrase_id"
            ),
            "phrases",
        )
        self._index = PositionalIndex.build(
            docs, items.select(F.explode("words").alias("term"))
        )
        self._matches = self._index.find(self._phrases, slop).withColumn(
            "document", F.struct("doc_id", "doc_key")
        )

    def matches(self) -> DataFrame:
        """Return ``doc_id, item_id, start, end`` for each match. Offsets are in words, and ``end`` is exclusive."""
        return self._by_item().select("doc_id", "item_id", "start", "end")

    def report(self) -> DataFrame:
        """Return ``doc_id, n_words``, the matched word count (``n_hit``) and the sorted ``items`` per input row."""
        preceding = (
            Window.partitionBy("document")
            .orderBy("start", "end")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        new_words = F.greatest(
            F.col("end") - F.greatest("start", F.max("end").over(preceding)), F.lit(0)
        )
        hits = (
            self._matches.withColumn("new", new_words)
            .groupBy("document")
            .agg(F.sum("new").alias("n_hit"))
        )
        items = (
            self._by_item()
            .groupBy("document")
            .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
        )
        return (
            self._index.lengths()
            .withColumn("document", F.struct("doc_id", "doc_key"))
            .join(hits.join(items, "document"), "document", "left")
            .select(
                "doc_id",
                "n_words",
                F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                F.coalesce("items", F.array()).alias("items"),
            )
        )

    def clean_documents(self) -> DataFrame:
        """Return the input rows that match no benchmark n-gram, unchanged."""
        contaminated = broadcast_if_small(
            materialize(self._matches.select("document").distinct(), "contaminated")
        )
        keyed_docs = self._docs.select(
            pack_row(),
            F.struct("doc_id", document_key().alias("doc_key")).alias("document"),
        )
        return unpack_row(keyed_docs.join(contaminated, "document", "left_anti"))

    def _by_item(self) -> DataFrame:
        phrase_items = (
            self._windows.join(self._phrases, "words")
            .select("phrase_id", "item_id")
            .distinct()
        )
        return self._matches.join(phrase_items, "phrase_id")
