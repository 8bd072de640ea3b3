"""String formatting helpers for building messages from column values."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerscan.functions.money import Number


def fill_template(template: str, **values: Column | str) -> Column:
    """Substitute the ``{name}`` placeholders in ``template``. Unlike ``format_string``, this propagates nulls."""
    parts = []
    for literal_text, field_name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal_text))
        if field_name is not None:
            parts.append(F.lit(values[field_name]).cast("string"))
    return F.concat(*parts)


def format_ordinal(number: Number) -> str:
    """Format ``number`` as an English ordinal: 91st, 95th, 99.5th."""
    text = f"{float(number):.8g}"
    if "." in text or text.endswith(("11", "12", "13")):
        return f"{text}th"
    return text + {"1": "st", "2": "nd", "3": "rd"}.get(text[-1], "th")
