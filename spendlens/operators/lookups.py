"""Lookups against another table: composite-key joins and id-to-name replacement.

Keys are compared as text with a trailing ``.0`` removed, so an id read as
``100.0`` from one file matches ``100`` from another while ``10`` and ``100``
stay apart.  The right side is reduced to the columns the lookup needs and
broadcast only when its measured size allows; otherwise the join shuffles and
adaptive execution splits hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import bounded_side


def key_text(c: Column) -> Column:
    """A join key as text: trimmed, with one trailing '.0' removed."""
    return F.regexp_replace(F.trim(c.cast("string")), r"\.0$", "")


def lookup_join(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str],
                columns: list[str], matched_col: str = "matched") -> DataFrame:
    """Left join ``columns`` of ``right`` on composite keys compared as text.

    Repeated right keys fan out, as in any left join.  ``matched_col`` says
    whether the row found a partner, so misses can be reported.
    """
    tmp = [f"_lk{i}" for i in range(len(right_keys))]
    r = right.select(*[key_text(F.col(k)).alias(t) for k, t in zip(right_keys, tmp)], *columns,
                     F.lit(True).alias("_hit"))
    r = bounded_side(r)
    lk = [f"_lv{i}" for i in range(len(left_keys))]
    l = left.withColumns({t: key_text(F.col(k)) for k, t in zip(left_keys, lk)})
    cond = None
    for a, b in zip(lk, tmp):
        c = l[a] == r[b]
        cond = c if cond is None else cond & c
    out = l.join(r, cond, "left")
    return (out.withColumn(matched_col, F.coalesce(F.col("_hit"), F.lit(False)))
            .drop("_hit", *lk, *tmp))


def id_name_map(pairs: DataFrame, id_col: str, name_col: str, order_col: str) -> DataFrame:
    """One name per id: of the distinct (id, name) pairs, the one with the greatest order wins."""
    return (pairs.where(F.col(id_col).isNotNull() & F.col(name_col).isNotNull())
            .groupBy(key_text(F.col(id_col)).alias("_id"), F.col(name_col).alias("_name"))
            .agg(F.max(order_col).alias("_order"))
            .groupBy("_id")
            .agg(F.max_by(F.struct("_order", "_name"), F.struct("_order", "_name"))["_name"].alias("_name")))


def lookup_replace(df: DataFrame, column: str, mapping: DataFrame, keep_misses: bool = True) -> DataFrame:
    """Replace ids in ``column`` with names from ``mapping`` (``_id``, ``_name``).

    Misses keep their value, or, with ``keep_misses`` off, are dropped.
    """
    m = bounded_side(mapping)
    joined = df.join(m, key_text(df[column]) == m["_id"], "left" if keep_misses else "inner")
    return joined.withColumn(column, F.coalesce(F.col("_name"), F.col(column))).drop("_id", "_name")
