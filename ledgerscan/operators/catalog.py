"""Display labels and execution order of the rules."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscan.rules.alerts import (
    DORMANT_ACTIVITY,
    RAPID_MOVEMENT,
    STRUCTURING,
    VELOCITY_SPIKE,
)
from ledgerscan.schemas import CATALOG_SCHEMA

# The catalog is configuration that is inlined into each query plan, so its size is capped.
MAX_CATALOG_RULES = 1_000


class CatalogEntry(NamedTuple):
    """A rule's alert code, display label and rank in the execution order."""

    code: str
    label: str
    rank: int


class RuleCatalog:
    """Maps rule codes to display labels. Unknown codes, such as retired ones, pass through unchanged."""

    def __init__(self, entries: Iterable[CatalogEntry]):
        self.entries = tuple(entries)
        self.codes = [entry.code for entry in self.entries]

    @classmethod
    def from_table(cls, catalog_df: DataFrame) -> "RuleCatalog":
        """Load a catalog from a table with ``rule``, ``rule_label`` and ``rule_rank`` columns."""
        rows = catalog_df.select(CATALOG_SCHEMA.names).take(MAX_CATALOG_RULES + 1)
        if len(rows) > MAX_CATALOG_RULES:
            raise ValueError(
                f"A rule catalog can hold at most {MAX_CATALOG_RULES} rules"
            )
        return cls(CatalogEntry(*row) for row in rows)

    def label(self, code: Column) -> Column:
        """Return the display label for ``code``, falling back to the code itself."""
        return F.coalesce(
            self._look_up(code, [entry.label for entry in self.entries], "string"), code
        )

    def has_label(self, code: Column, label: str) -> Column:
        """Return whether ``code`` is displayed as ``label``. Compares raw codes to allow predicate pushdown."""
        matching_codes = [entry.code for entry in self.entries if entry.label == label]
        return code.isin(
            matching_codes if label in self.codes else [*matching_codes, label]
        )

    def label_list(self, codes: Column) -> Column:
        """Replace each code in a comma-separated list with its display label."""
        return F.array_join(
            F.transform(F.split(codes, ","), lambda code: self.label(F.trim(code))),
            ", ",
        )

    def in_running_order(self, codes: Column) -> Column:
        """Sort an array of codes by rank. Unknown codes sort last, in code point order."""

        def sort_key(code: Column) -> Column:
            rank = self._look_up(code, [entry.rank for entry in self.entries], "int")
            return F.struct(
                rank.isNull().alias("unlisted"), rank.alias("rank"), code.alias("code")
            )

        return F.sort_array(F.transform(codes, sort_key))["code"]

    def _look_up(self, code: Column, values: list, value_type: str) -> Column:
        lookup_map = F.map_from_arrays(F.lit(self.codes), F.lit(values)).cast(
            f"map<string,{value_type}>"
        )
        return F.try_element_at(lookup_map, code)


# The built-in rules with their display labels, in execution order.
STANDARD_CATALOG = RuleCatalog(
    [
        CatalogEntry(STRUCTURING, "Structuring", 1),
        CatalogEntry(VELOCITY_SPIKE, "Velocity Spike", 2),
        CatalogEntry(DORMANT_ACTIVITY, "Dormant Activity", 3),
        CatalogEntry(RAPID_MOVEMENT, "Rapid Movement", 4),
    ]
)
