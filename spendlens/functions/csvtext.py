"""Column expressions that read landed CSV text: cells, dates and numbers.

A landed report arrives as one row per line, so parsing is a per-row
expression: splitting on commas outside double quotes, unquoting, and trying
each known date layout in turn.  All of it stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# Cell texts read as missing (exact, case-sensitive).
NULL_TOKENS = ["", "nan", "NaN", "-", "N/A", "#N/A", "null", "--"]

# A comma followed by an even number of double quotes up to the end of the line
# lies outside any quoted cell.
_SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

# English month abbreviations, January first.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Excel serial day numbers accepted as dates, and their day zero.
SERIAL_MIN, SERIAL_MAX = 20000, 80000
SERIAL_EPOCH = "1899-12-30"


def unquote(cell: Column) -> Column:
    """Remove the quotes of a quoted cell and undouble inner quotes."""
    quoted = cell.startswith('"')
    body = F.regexp_replace(cell, r'^"|"$', "")
    return F.when(quoted, F.regexp_replace(body, '""', '"')).otherwise(cell)


def raw_cells(line) -> Column:
    """The cells of a CSV line, unquoted and trimmed; null tokens are kept as text."""
    parts = F.split(F.coalesce(col_of(line), F.lit("")), _SPLIT_OUTSIDE_QUOTES, -1)
    return F.transform(parts, lambda c: F.trim(unquote(c)))


def header_names(line) -> Column:
    """The cells of a header line as written, only without CSV quoting."""
    return F.transform(F.split(col_of(line), _SPLIT_OUTSIDE_QUOTES, -1), unquote)


def null_token_as_null(cell: Column) -> Column:
    return F.when(~cell.isin(NULL_TOKENS), cell)


def csv_cells(line) -> Column:
    """The cells of a CSV line, trimmed, with null tokens as null."""
    return F.transform(raw_cells(line), null_token_as_null)


def first_cell(line) -> Column:
    """The first cell of a CSV line, unquoted and trimmed (a cheap prefix parse)."""
    head = F.regexp_extract(F.coalesce(col_of(line), F.lit("")), r'^("(?:[^"]|"")*"|[^,]*)', 1)
    return F.trim(unquote(head))


def is_blank(line) -> Column:
    return F.trim(F.coalesce(col_of(line), F.lit(""))) == ""


def clean_number(cell) -> Column:
    """A report number with '$', ',' and spaces dropped, as a double; null when it is not one."""
    text = F.regexp_replace(col_of(cell), r"[$,\s]", "")
    return F.when(text.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))


def _ymd(y: Column, m: Column, d: Column) -> Column:
    ts = F.try_make_timestamp_ntz(years=y.cast("int"), months=m.cast("int"), days=d.cast("int"),
                                  hours=F.lit(0), mins=F.lit(0), secs=F.lit(0))
    return ts.cast("date")


def _group(text: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(text, pattern, i)


def report_date(cell) -> Column:
    """Parse a report's Date cell; null when no accepted layout gives a real date.

    Layouts, tried in order: M/D/YY and M/D/YYYY; integer serial days from
    1899-12-30 between 20000 and 80000; YYYYMMDD; YYYY-MM-DD with an optional
    ' 00:00:00'; D-Mon-YY with an English month in any case; M.D.YY.  Two-digit
    years are 20YY.
    """
    t = F.trim(col_of(cell))
    slash = r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$"
    iso = r"^(\d{4})-(\d{2})-(\d{2})( 00:00:00)?$"
    compact = r"^(\d{4})(\d{2})(\d{2})$"
    dmy = r"^(\d{1,2})-([A-Za-z]{3})-(\d{2})$"
    dotted = r"^(\d{1,2})\.(\d{1,2})\.(\d{2})$"

    def year(y: Column) -> Column:
        return F.when(F.length(y) == 2, F.lit(2000) + y.cast("int")).otherwise(y.cast("int"))

    serial = t.try_cast("long")
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(_group(t, dmy, 2)))
    return (
        F.when(t.rlike(slash), _ymd(year(_group(t, slash, 3)), _group(t, slash, 1), _group(t, slash, 2)))
        .when(t.rlike(r"^\d+$") & serial.between(SERIAL_MIN, SERIAL_MAX),
              F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial.cast("int")))
        .when(t.rlike(compact), _ymd(_group(t, compact, 1), _group(t, compact, 2), _group(t, compact, 3)))
        .when(t.rlike(iso), _ymd(_group(t, iso, 1), _group(t, iso, 2), _group(t, iso, 3)))
        .when(t.rlike(dmy) & (month_no > 0),
              _ymd(F.lit(2000) + _group(t, dmy, 3).cast("int"), month_no, _group(t, dmy, 1)))
        .when(t.rlike(dotted), _ymd(F.lit(2000) + _group(t, dotted, 3).cast("int"),
                                    _group(t, dotted, 1), _group(t, dotted, 2)))
    )
