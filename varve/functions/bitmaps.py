"""Activity bitmaps that encode 32 days in one integer, with the snapshot day in the highest bit."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BITMAP_DAYS = 32

# Length in days of each lookback window, including the snapshot day.
SPANS = {"daily": 1, "weekly": 7, "monthly": BITMAP_DAYS}


def _day_bit_sql(day: str, as_of: str, days: int) -> str:
    # Shift distances wrap around, so exclude ages outside the bitmap before shifting.
    age = f"datediff({as_of}, {day})"
    max_age = min(days, BITMAP_DAYS) - 1
    return f"if({age} BETWEEN 0 AND {max_age}, shiftleft(1L, {BITMAP_DAYS - 1} - {age}), 0L)"


def day_bit(day: str, as_of: str, days: int = BITMAP_DAYS) -> Column:
    """Return the bit for ``day``, or 0 if it is outside the ``days`` days ending on ``as_of``."""
    return F.expr(_day_bit_sql(day, as_of, days))


def dates_to_bits(dates: str, as_of: str, days: int = BITMAP_DAYS) -> Column:
    """Encode an array of dates as a bitmap without exploding it."""
    bit_sql = _day_bit_sql("active", as_of, days)
    return F.expr(f"aggregate({dates}, 0L, (bits, active) -> bits | {bit_sql})")


def to_bit_string(bitmap: str) -> Column:
    """Format a bitmap as 32 binary digits, with the snapshot day leftmost."""
    return F.expr(f"lpad(bin({bitmap} & {age_mask(BITMAP_DAYS)}L), {BITMAP_DAYS}, '0')")


def to_bit_vector(bitmap: str) -> Column:
    """Unpack a bitmap into an array of zeros and ones, indexed by age in days."""
    bits_sql = ", ".join(
        f"double(getbit({bitmap}, {bit}))" for bit in reversed(range(BITMAP_DAYS))
    )
    return F.expr(f"array({bits_sql})")


def age_mask(days: int) -> int:
    """Return the bitmask that selects the latest ``days`` days of a bitmap."""
    return (2**days - 1) << (BITMAP_DAYS - days)


def active_days(bitmap: str, days: int = BITMAP_DAYS) -> Column:
    """Count the active days in the latest ``days`` days."""
    return F.expr(f"bit_count({bitmap} & {age_mask(days)}L)")


def is_active(bitmap: str, span: str) -> Column:
    """Return whether there is any activity in the daily, weekly or monthly lookback window."""
    return F.expr(f"({bitmap} & {age_mask(SPANS[span])}L) != 0")
