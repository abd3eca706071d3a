"""Column expressions that turn landed text into numbers, dates and clean strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def money_amount(c) -> Column:
    """Budget text as a number: drop '$', ',' and spaces; a trailing k or m multiplies.

    Anything that is not then a plain decimal number gives null.
    """
    raw = F.regexp_replace(col_of(c), r"[\$,\s]", "")
    suffix = F.lower(F.regexp_extract(raw, r"([kKmM])$", 1))
    digits = F.regexp_replace(raw, r"[kKmM]$", "")
    factor = F.when(suffix == "k", F.lit(1000.0)).when(suffix == "m", F.lit(1_000_000.0)).otherwise(F.lit(1.0))
    return F.when(digits.rlike(DECIMAL_PATTERN), digits.try_cast("double") * factor)


def report_number(c) -> Column:
    """A report cell as a number: drop '$', ',' and spaces; null for anything else."""
    raw = F.regexp_replace(col_of(c), r"[\$,\s]", "")
    return F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast("double"))


def percent_decode(c) -> Column:
    """Percent-decode as UTF-8, leaving '+' and malformed escapes as written."""
    protected = F.regexp_replace(F.regexp_replace(col_of(c), r"%(?![0-9A-Fa-f]{2})", "%25"),
                                 r"\+", "%2B")
    return F.try_url_decode(protected)


# Video file extensions that prefix ad names as '<file>.<ext>_<ad>'.
VIDEO_PREFIX = r"(?is)^.*\.(mp4|mov|avi)_"


def strip_video_prefix(c) -> Column:
    return F.regexp_replace(col_of(c), VIDEO_PREFIX, "")
