"""Column expressions for parsing strings into typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"[+-]?[0-9]+"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

# A cast alone would drop fractional digits, fill in a partial date or ignore a time zone offset.
_TYPE_PATTERNS = {
    "decimal(20,0)": _INTEGER,
    "date": _DATE,
    "timestamp_ntz": _DATE + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
}


def _matches_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"


def parse_minutes(text: str) -> Column:
    """Parse ``M:S`` or ``M`` as decimal minutes, returning null for any other format."""
    minutes = f"try_cast(split_part({text}, ':', 1) AS double)"
    seconds = f"coalesce(try_cast(split_part({text}, ':', 2) AS double), 0)"
    return F.expr(
        f"if({_matches_sql(text, '[0-9]+(:[0-9]+)?')}, {minutes} + {seconds} / 60, NULL)"
    )


def contains_code(text: str, code: str) -> Column:
    """Return whether ``text`` contains ``code`` (case-sensitive), or false if the text is null."""
    return F.coalesce(F.contains(text, F.lit(code)), F.lit(False))


def parse_lossless(text: str, data_type: str) -> Column:
    """Cast text to ``data_type``, returning null if the cast is invalid or lossy."""
    cast_sql = f"try_cast({text} AS {data_type})"
    if data_type in _TYPE_PATTERNS:
        cast_sql = (
            f"if({_matches_sql(text, _TYPE_PATTERNS[data_type])}, {cast_sql}, NULL)"
        )
    return F.expr(cast_sql)
