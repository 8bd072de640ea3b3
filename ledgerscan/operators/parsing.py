"""Parse the lines of CSV extracts into typed payments, with a reject reason for every invalid line.

Each file's columns are resolved from its own header, the first non-empty line. Empty lines are skipped,
empty fields become null and whitespace is not trimmed.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerscan.functions.csv_text import parse_number, split_fields
from ledgerscan.functions.money import percentage
from ledgerscan.operators.filters import is_monitored
from ledgerscan.plans.skew import skew_aware_lookup
from ledgerscan.schemas import PAYMENT_SCHEMA, PAYMENT_VALUE_COLUMNS
from ledgerscan.sources.extracts import (
    index_blocks,
    is_non_empty_line,
    has_line_ids,
    assign_line_ids,
    get_block_first_lines,
    pin_file_splits,
    with_provisional_ids,
)
from ledgerscan.sources.scratch import materialize

# Required columns, spelled as in the extract header. Their names are lowercased on output.
REQUIRED_HEADERS = (
    "step",
    "type",
    "amount",
    "nameOrig",
    "nameDest",
    "oldbalanceOrg",
    "isFraud",
)

# Optional columns that are stored as separate string columns. Any others go into ``other_fields``.
OPTIONAL_HEADERS = ("memo",)

# Sentinel for ``optional_headers`` that selects every additional column found in the headers.
ALL_HEADERS = None

MISSING_COLUMN = "missing_column"
BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"

_OTHER_FIELDS = "other_fields"
_REJECT_COLUMNS = ("line_id", "file_name", "reason", "line_text")
_NUMBER_FIELDS = [
    field for field in PAYMENT_SCHEMA[1:] if isinstance(field.dataType, NumericType)
]


def parse_lines(
    lines: DataFrame, optional_headers: Sequence[str] | None = OPTIONAL_HEADERS
) -> DataFrame:
    """Return one row per data line, with the parsed payment or the reject ``reason``.

    Reject reasons, in order of precedence: the header lacks a required column; the line has malformed quoting
    or a different field count than the header; a number is malformed or overflows. ``line_text`` is kept
    for rejected lines only. An optional column whose name is empty or already in use (case-insensitive) stays in
    ``other_fields``.
    """
    lines = lines.select("line_id", "file_name", "line_text").filter(
        F.col("line_text") != ""
    )
    return _parse_data_lines(
        lines,
        _extract_file_headers(lines.filter(is_non_empty_line())),
        optional_headers,
    )


def _parse_data_lines(
    lines: DataFrame, headers: DataFrame, optional_headers: Sequence[str] | None
) -> DataFrame:
    """Parse the non-empty ``lines`` that follow the ``headers`` of their files."""
    if optional_headers is ALL_HEADERS:
        headers = materialize(headers, "headers")
        header_names = (
            headers.filter("is_complete").select(F.explode("names")).distinct()
        )
        optional_headers = sorted(name for (name,) in header_names.collect())
    extra_headers = _get_storable_headers(optional_headers)
    known_headers = [*REQUIRED_HEADERS, *extra_headers]
    layouts = materialize(_get_column_positions(headers, known_headers), "layouts")
    field_by_header = {
        header: _field_at(F.col("positions")[index])
        for index, header in enumerate(known_headers)
    }
    other_fields = F.transform_values(
        "other_positions", lambda _, position: _field_at(position)
    ).alias(_OTHER_FIELDS)
    split_lines = (
        skew_aware_lookup(lines, layouts, ["file_name"], "left")
        .filter(_follows_header())
        .withColumn("fields", split_fields(F.col("line_text")))
    )
    raw_records = split_lines.select(
        "line_id",
        "file_name",
        "line_text",
        F.when(~F.col("is_complete"), MISSING_COLUMN)
        .when(~F.array_size("fields").eqNullSafe(F.col("field_count")), BAD_SHAPE)
        .alias("reason"),
        *(field_by_header[header].alias(header.lower()) for header in REQUIRED_HEADERS),
        F.struct(
            *(field_by_header[header].alias(header) for header in extra_headers),
            other_fields,
        ).alias("extras"),
    )
    numeric_columns = {
        field.name: parse_number(F.col(field.name), field.dataType)
        for field in _NUMBER_FIELDS
    }
    not_null_flags = {
        f"has_{name}": F.col(name).isNotNull() for name in numeric_columns
    }
    has_invalid_number = reduce(
        or_, (F.col(f"has_{name}") & F.col(name).isNull() for name in numeric_columns)
    )
    # Predicate pushdown inlines a computed column's expression, so filtering on the reason would split each
    # line about 40 times. Wrap it in explode, because Spark does not push down filters on generator output.
    reason = F.explode(
        F.array(F.coalesce("reason", F.when(has_invalid_number, BAD_NUMBER)))
    )
    return (
        raw_records.withColumns(not_null_flags | numeric_columns)
        .withColumn("reason", reason)
        .withColumn("line_text", F.when(~_is_loaded(), F.col("line_text")))
        .drop(*not_null_flags)
    )


def stage_lines(
    lines: DataFrame,
    optional_headers: Sequence[str] | None = OPTIONAL_HEADERS,
    counts: Observation | None = None,
    first_id: int = 1,
) -> DataFrame:
    """Materialize the ``parse_lines`` output for reuse, keeping only monitored payments and rejected lines.

    Files are scanned twice: once to find headers and count lines, and once to parse. Line IDs are assigned after
    materialization, starting at ``first_id``, to avoid copying the raw text. ``counts`` observes
    ``payment_count_aggs`` over all lines before they are filtered.
    """

    def materialize_parsed(parsed: DataFrame) -> DataFrame:
        if counts is not None:
            parsed = parsed.observe(counts, *payment_count_aggs())
        masked_columns = {
            name: F.when(is_monitored(), parsed[name])
            for name in parsed.drop(*_REJECT_COLUMNS).columns
        }
        return materialize(
            parsed.filter(is_monitored() | ~_is_loaded()).withColumns(masked_columns),
            "parsed",
        )

    if has_line_ids(lines):
        return materialize_parsed(parse_lines(lines, optional_headers))
    lines = with_provisional_ids(lines)
    with pin_file_splits(lines.sparkSession):
        blocks = index_blocks(lines, first_id, keep_text=_may_be_complete_header())
        staged = materialize_parsed(
            _parse_data_lines(
                lines.filter(is_non_empty_line()),
                _extract_file_headers(get_block_first_lines(blocks)),
                optional_headers,
            )
        )
    return assign_line_ids(staged, blocks)


def get_loaded_payments(parsed: DataFrame) -> DataFrame:
    """Return payments of every type from the accepted lines, using the line ID as ``txn_id``."""
    accepted = parsed.filter(_is_loaded())
    return accepted.select(
        F.col("line_id").alias("txn_id"), *PAYMENT_VALUE_COLUMNS, "extras.*"
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text, so that they can be fixed and resubmitted."""
    return parsed.filter(~_is_loaded()).select(*_REJECT_COLUMNS)


def payment_count_aggs() -> list[Column]:
    """Return aggregates for the loaded row count and the count and percentage of those that are monitored."""
    loaded_count = F.count_if(_is_loaded())
    monitored_count = F.count_if(_is_loaded() & is_monitored())
    return [
        loaded_count.alias("loaded_rows"),
        monitored_count.alias("kept_rows"),
        percentage(monitored_count, loaded_count).alias("kept_pct"),
    ]


def load_count_aggs() -> list[Column]:
    """Return aggregates for the total and rejected line counts, plus ``payment_count_aggs``."""
    return [
        F.count("*").alias("data_lines"),
        F.count("reason").alias("rejected_lines"),
        *payment_count_aggs(),
    ]


def build_file_audit(lines: DataFrame) -> DataFrame:
    """Compute ``load_count_aggs`` per file. Files without data lines get zero counts."""
    counts = parse_lines(lines).groupBy("file_name").agg(*load_count_aggs())
    audit = lines.select("file_name").distinct().join(counts, "file_name", "left")
    return audit.fillna(0, ["data_lines", "rejected_lines", "loaded_rows", "kept_rows"])


def _follows_header() -> Column:
    return F.col("line_id") != F.col("header_id")


def _may_be_complete_header() -> Column:
    """Check whether a line contains every required column name.

    For a header that fails this check only the position is needed, since all lines after it are rejected.
    """
    return reduce(
        and_, (F.col("line_text").contains(name) for name in REQUIRED_HEADERS)
    )


def _is_loaded() -> Column:
    return F.col("reason").isNull()


def _field_at(position: Column) -> Column:
    return F.nullif(F.get("fields", position), F.lit(""))


def _get_storable_headers(headers: Sequence[str]) -> list[str]:
    used_names = {"", _OTHER_FIELDS, *PAYMENT_SCHEMA.names}
    storable_headers = []
    for header in headers:
        if header.lower() not in used_names:
            used_names.add(header.lower())
            storable_headers.append(header)
    return storable_headers


def _extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line ID, its column ``names`` and whether all required columns are present."""
    headers = lines.groupBy("file_name").agg(
        F.min(F.struct("line_id", "line_text")).alias("header")
    )
    names = split_fields(F.col("header.line_text")).alias("names")
    missing_headers = F.array_except(F.lit(list(REQUIRED_HEADERS)), "names")
    return headers.select(
        "file_name", F.col("header.line_id").alias("header_id"), names
    ).withColumn("is_complete", F.array_size(missing_headers).eqNullSafe(0))


def _get_column_positions(headers: DataFrame, known_headers: list[str]) -> DataFrame:
    """Return the positions of the known columns and of any other columns for each file in ``headers``."""
    names = F.col("names")

    def find_first_position(name: Column | str) -> Column:
        return (F.array_position(names, name) - 1).cast("int")

    def build_other_entry(name: Column, position: Column) -> Column:
        # Suffix duplicate names with the column number so no field is lost: 'memo' in column 9 becomes 'memo#9'.
        is_duplicate = find_first_position(name) != position
        suffixed_name = F.when(
            is_duplicate | name.rlike(r"#[0-9]+\z"),
            F.concat(name, F.lit("#"), position + 1),
        )
        return F.when(
            is_duplicate | ~name.isin(known_headers),
            F.struct(F.coalesce(suffixed_name, name), position),
        )

    other_entries = F.array_compact(F.transform(names, build_other_entry))
    return headers.select(
        "file_name",
        "header_id",
        F.array_size(names).alias("field_count"),
        "is_complete",
        F.array(*map(find_first_position, known_headers)).alias("positions"),
        F.when(
            F.array_size(other_entries) > 0, F.map_from_entries(other_entries)
        ).alias("other_positions"),
    )
