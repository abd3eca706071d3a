"""Column transforms used when conforming a source to the fact layout.

Every function takes a DataFrame and returns one, and is made of column
expressions, so it runs inside whole-stage code generation with no shuffle.
The exceptions say so: ``filter_with_fallback`` aggregates a flag per group,
``prune_zero_columns`` runs one global aggregate, and ``pivot_sum`` shuffles
on its grouping columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marks a key column whose own underscores are removed before joining.
STRIP_MARK = "::"


def key_part(c: Column, placeholder: str = "") -> Column:
    """A composite-key part: nulls become the placeholder so later tokens keep their position."""
    return F.coalesce(c.cast("string"), F.lit(placeholder))


def build_placement_key(df: DataFrame, columns: list[str], out: str = "full_placement",
                        placeholder: str = "") -> DataFrame:
    """Join the named columns with '_' into one key column.

    A column written as ``::name`` loses its own underscores first, so it
    stays a single token.  Columns the frame lacks are skipped.
    """
    parts = []
    for spec in columns:
        strip = spec.startswith(STRIP_MARK)
        name = spec[len(STRIP_MARK):] if strip else spec
        if name not in df.columns:
            continue
        c = F.col(name).cast("string")
        if strip:
            c = F.replace(c, F.lit("_"), F.lit(""))
        parts.append(key_part(c, placeholder))
    return df.withColumn(out, F.concat_ws("_", *parts) if parts else F.lit(""))


def map_metrics(df: DataFrame, mapping: dict[str, list[str]], keep: Iterable[str] = (),
                date_column: str = "day") -> DataFrame:
    """Canonical columns from raw ones.

    Each canonical metric is the sum of its listed raw columns, nulls counting
    as 0; raw columns the frame lacks add nothing.  For ``date_column`` the
    last listed raw column present wins.
    """
    cols = [F.col(k) for k in keep]
    for target, raws in mapping.items():
        present = [r for r in raws if r in df.columns]
        if target == date_column:
            cols.append((F.col(present[-1]) if present else F.lit(None).cast("date")).alias(target))
            continue
        total = F.lit(0.0)
        for r in present:
            total = total + F.coalesce(F.col(r).cast("double"), F.lit(0.0))
        cols.append(total.alias(target))
    return df.select(*cols)


def planned_twins(df: DataFrame, metrics: list[str], prefix: str = "planned_") -> DataFrame:
    """Send each metric to its planned twin column (``net_cost`` -> ``planned_net_cost``)."""
    return df.withColumnsRenamed({m: f"{prefix}{m}" for m in metrics})


def derive_by_rules(df: DataFrame, target: str, rules: list[tuple[Column, str, float]]) -> DataFrame:
    """``target = source x factor`` on rows a rule matches, 0 elsewhere.

    ``rules`` are (condition, source column, factor).  A row matched by several
    rules takes the first matching rule's source and the product of all the
    matching factors: matching again multiplies again.
    """
    if not rules:
        return df.withColumn(target, F.lit(0.0))
    matched = [F.coalesce(cond, F.lit(False)) for cond, _, _ in rules]
    source = F.coalesce(*[F.when(m, F.col(src).cast("double")) for m, (_, src, _) in zip(matched, rules)])
    factor = F.lit(1.0)
    for m, (_, _, f) in zip(matched, rules):
        factor = factor * F.when(m, F.lit(float(f))).otherwise(F.lit(1.0))
    any_match = matched[0]
    for m in matched[1:]:
        any_match = any_match | m
    return df.withColumn(target, F.when(any_match, F.coalesce(source, F.lit(0.0)) * factor)
                         .otherwise(F.lit(0.0)))


def filter_with_fallback(df: DataFrame, column: str, literals: list[str], group: str) -> DataFrame:
    """Rows whose ``column`` contains any literal; a group with no such row keeps all its rows.

    The flag is a per-group aggregate joined back, so the decision is made on
    the whole group without collecting it anywhere.
    """
    hit = F.lit(False)
    for lit in literals:
        hit = hit | F.coalesce(F.col(column).contains(lit), F.lit(False))
    flagged = df.withColumn("_hit", hit)
    any_hit = flagged.groupBy(group).agg(F.bool_or("_hit").alias("_any_hit"))
    joined = flagged.join(any_hit, flagged[group].eqNullSafe(any_hit[group]), "left").drop(any_hit[group])
    return joined.where(F.col("_hit") | ~F.coalesce(F.col("_any_hit"), F.lit(False))).drop("_hit", "_any_hit")


def filter_report_rows(df: DataFrame, required: list[str], positive: str | None = None,
                       allow: tuple[str, list[str]] | None = None) -> DataFrame:
    """Drop rows with a null in ``required``, a zero or null ``positive`` metric, or outside an allow-list."""
    out = df
    for c in required:
        out = out.where(F.col(c).isNotNull())
    if positive:
        out = out.where(F.coalesce(F.col(positive), F.lit(0.0)) != 0)
    if allow:
        out = out.where(F.col(allow[0]).isin(allow[1]))
    return out


def prune_columns(df: DataFrame, removal: list[str], canonical: list[str] | None = None) -> DataFrame:
    """Drop the listed columns; with ``canonical`` given, keep only those plus the listed ones."""
    if canonical is not None:
        wanted = [c for c in canonical if c in df.columns]
        wanted += [c for c in removal if c in df.columns and c not in wanted]
        return df.select(*wanted)
    return df.drop(*removal)


def prune_zero_columns(df: DataFrame, candidates: list[str]) -> DataFrame:
    """Drop candidate columns that are zero, null or non-numeric on every row.

    One global aggregate computes a flag per candidate (a single row comes
    back to the driver); the drop is then a plain projection.
    """
    present = [c for c in candidates if c in df.columns]
    if not present:
        return df
    flags = df.agg(*[F.coalesce(F.bool_or(F.coalesce(F.col(c).try_cast("double"), F.lit(0.0)) != 0),
                                F.lit(False)).alias(c) for c in present]).first()
    return df.drop(*[c for c in present if not flags[c]])


def add_constant_column(df: DataFrame, name: str, value: str) -> DataFrame:
    """Add or overwrite a string column holding one value."""
    return df.withColumn(name, F.lit(value).cast("string"))


def rename_columns(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Rename columns; a name that would repeat gets ' 1', ' 2', ... in column order."""
    names = [renames.get(c, c) for c in df.columns]
    seen: dict[str, int] = {}
    unique = []
    for n in names:
        if n in seen:
            seen[n] += 1
            unique.append(f"{n} {seen[n]}")
        else:
            seen[n] = 0
            unique.append(n)
    return df.toDF(*unique)


def coalesce_columns(df: DataFrame, first: str, second: str) -> DataFrame:
    """Fill nulls of ``first`` from ``second`` and drop ``second``."""
    return df.withColumn(first, F.coalesce(F.col(first), F.col(second))).drop(second)


def concat_columns(df: DataFrame, first: str, second: str, placeholder: str = "") -> DataFrame:
    """Set ``first`` to ``first_second`` and drop ``second``; a null part becomes the placeholder."""
    return (df.withColumn(first, F.concat_ws("_", key_part(F.col(first), placeholder),
                                             key_part(F.col(second), placeholder)))
            .drop(second))


def replace_on_token_match(df: DataFrame, column: str, other: str, delimiter: str, position: int,
                           value: str) -> DataFrame:
    """Replace ``column`` with ``value`` where its token at 0-based ``position`` equals column ``other``."""
    tok = F.get(F.split(F.col(column), _quoted(delimiter), -1), position)
    return df.withColumn(column, F.when(F.coalesce(tok == F.col(other), F.lit(False)), F.lit(value))
                         .otherwise(F.col(column)))


def _quoted(delimiter: str) -> str:
    """The delimiter as a regular expression matching it literally."""
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)


def split_compound_field(df: DataFrame, column: str, fields: list[str], delimiters: list[str]) -> DataFrame:
    """Peel fields off ``column`` at successive delimiters; the last field takes the rest.

    ``delimiters[i]`` separates ``fields[i]`` from what follows.  When the
    value runs out, the remaining fields are null.
    """
    if len(delimiters) != len(fields) - 1:
        raise ValueError("need one delimiter between each pair of fields")
    rest = F.col(column)
    out = {}
    for name, delim in zip(fields[:-1], delimiters):
        parts = F.split(rest, _quoted(delim), 2)
        out[name] = F.get(parts, 0)
        rest = F.get(parts, 1)
    out[fields[-1]] = rest
    return df.withColumns(out)


def combine_name_parts(df: DataFrame, column: str, out: str, positions: list[int], delimiter: str = "_",
                       joiner: str = "_", gap: str = "0") -> DataFrame:
    """Build one dimension from the tokens of ``column`` at 0-based positions; a missing token is ``gap``."""
    toks = F.split(F.col(column), _quoted(delimiter), -1)
    parts = [F.coalesce(F.nullif(F.get(toks, p), F.lit("")), F.lit(gap)) for p in positions]
    return df.withColumn(out, F.when(F.col(column).isNotNull(), F.concat_ws(joiner, *parts)))


def apply_constants(df: DataFrame, constants: list[tuple[str | None, str, str]], scope: str) -> DataFrame:
    """Overwrite columns with constants, for every row or only rows whose ``scope`` equals a name.

    ``constants`` are (scope value or None for all, column, value); the last
    rule that applies to a row wins.
    """
    out = df
    for where, column, value in constants:
        v = F.lit(value)
        if column in out.columns:
            v = v.cast(out.schema[column].dataType)
        new = v if where is None else F.when(F.col(scope) == F.lit(where), v).otherwise(
            F.col(column) if column in out.columns else F.lit(None).cast("string"))
        out = out.withColumn(column, new)
    return out


def custom_metrics(df: DataFrame, formulas: dict[str, str]) -> DataFrame:
    """Add one column per formula, each a Spark SQL expression over the frame's columns."""
    return df.withColumns({name: F.expr(sql) for name, sql in formulas.items()})


def conform_schema(df: DataFrame, columns: dict[str, str], renames: dict[str, str] | None = None) -> DataFrame:
    """Bring a frame to a column list: legacy names renamed, missing columns typed nulls, extras dropped."""
    out = df.withColumnsRenamed(renames or {})
    return out.select(*[(F.col(c).cast(t) if c in out.columns else F.lit(None).cast(t)).alias(c)
                        for c, t in columns.items()])


def pivot_sum(df: DataFrame, groups: list[str], pivot: str, values: list[str],
              categories: list[str]) -> DataFrame:
    """Sum value columns per group, one column per category.

    Nulls count as 0.  With one value column the columns are named
    ``value - category``, with several ``value_category``.  The categories are
    given, so Spark needs no extra pass to discover them.
    """
    filled = df.select(*groups, pivot, *[F.coalesce(F.col(v).cast("double"), F.lit(0.0)).alias(v) for v in values])
    wide = filled.groupBy(*groups).pivot(pivot, categories).agg(*[F.sum(v).alias(v) for v in values])
    renames = {}
    for cat in categories:
        for v in values:
            src = cat if len(values) == 1 else f"{cat}_{v}"
            renames[src] = f"{v} - {cat}" if len(values) == 1 else f"{v}_{cat}"
    wide = wide.withColumnsRenamed(renames)
    return wide.fillna(0.0, subset=list(renames.values()))
