"""Conforming steps: column operators on built rows, and rule jobs against a plain-Python version."""

import pandas as pd
import pytest

from reference_check import duckdb_result, rows_of
from spendlens.operators import columns as cols
from spendlens.operators.lookups import id_name_map, lookup_join, lookup_replace
from spendlens.plans import conform
from pyspark.sql import functions as F


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is not None, v) for v in r))


def test_placement_key_keeps_positions_and_strips_marked(spark):
    df = spark.createDataFrame([("C1", None, "a_b"), ("C2", "V", None)], "campaign string, vendor string, tg string")
    out = cols.build_placement_key(df, ["campaign", "vendor", "absent", "::tg"])
    assert [r.full_placement for r in out.orderBy("campaign").collect()] == ["C1__ab", "C2_V_"]


def test_derive_by_rules_multiplies_on_repeat_match(spark):
    df = spark.createDataFrame([("x_A_B", 10.0, 4.0), ("x_A", 10.0, 4.0), ("y", 10.0, 4.0), (None, 1.0, 1.0)],
                               "p string, s1 double, s2 double")
    rules = [(F.col("p").contains("_A"), "s1", 2.0), (F.col("p").contains("_B"), "s2", 3.0)]
    got = {r.p: r.t for r in cols.derive_by_rules(df, "t", rules).collect()}
    assert got == {"x_A_B": 60.0, "x_A": 20.0, "y": 0.0, None: 0.0}


def test_filter_with_fallback_keeps_whole_group_without_match(spark):
    df = spark.createDataFrame([("g1", "a_CTV_b"), ("g1", "plain"), ("g2", "plain"), ("g2", None)],
                               "g string, p string")
    out = cols.filter_with_fallback(df, "p", ["_CTV_"], group="g")
    assert _rows(out.select("g", "p")) == [("g1", "a_CTV_b"), ("g2", None), ("g2", "plain")]


def test_rename_duplicates_get_numbers(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert cols.rename_columns(df, {"a": "x", "b": "x", "c": "x"}).columns == ["x", "x 1", "x 2"]


def test_split_compound_field_runs_out(spark):
    df = spark.createDataFrame([("a_b_c_d_e",), ("a",), (None,)], "v string")
    out = cols.split_compound_field(df, "v", ["f1", "f2", "rest"], ["_", "_"])
    got = {r.v: (r.f1, r.f2, r.rest) for r in out.collect()}
    assert got == {"a_b_c_d_e": ("a", "b", "c_d_e"), "a": ("a", None, None), None: (None, None, None)}


def test_combine_name_parts_fills_gaps(spark):
    df = spark.createDataFrame([("a__c",), ("a",)], "v string")
    got = {r.v: r.m for r in cols.combine_name_parts(df, "v", "m", [0, 1, 2], joiner="-").collect()}
    assert got == {"a__c": "a-0-c", "a": "a-0-0"}


def test_lookup_join_matches_trailing_zero_only(spark):
    left = spark.createDataFrame([("100",), ("10",), ("1",), (None,)], "k string")
    right = spark.createDataFrame([("100.0", "hundred"), ("100", "again")], "k string, name string")
    out = lookup_join(left, right, ["k"], ["k"], ["name"])
    got = sorted((r.k or "", r.name or "", r.matched) for r in out.collect())
    assert got == [("", "", False), ("1", "", False), ("10", "", False),
                   ("100", "again", True), ("100", "hundred", True)]


def test_lookup_replace_last_pair_wins(spark):
    pairs = spark.createDataFrame([("7", "old", 1), ("7", "new", 2), ("8", "eight", 1)], "id string, name string, o int")
    m = id_name_map(pairs, "id", "name", "o")
    df = spark.createDataFrame([("7",), ("8",), ("9",)], "v string")
    assert _rows(lookup_replace(df, "v", m)) == [("9",), ("eight",), ("new",)]
    assert _rows(lookup_replace(df, "v", m, keep_misses=False)) == [("eight",), ("new",)]


def test_pivot_sum_names_single_value(spark):
    df = spark.createDataFrame([("d", "a", 1.0), ("d", "a", None), ("d", "b", 2.0)], "g string, c string, v double")
    out = cols.pivot_sum(df, ["g"], "c", ["v"], ["a", "b", "z"])
    assert out.columns == ["g", "v - a", "v - b", "v - z"]
    assert _rows(out) == [("d", 1.0, 2.0, 0.0)]


def test_apply_constants_last_rule_wins(spark):
    df = spark.createDataFrame([("A", "x"), ("B", "y")], "scope string, c string")
    out = cols.apply_constants(df, [(None, "c", "all"), ("A", "c", "onlyA"), ("A", "new", "n")], "scope")
    assert _rows(out) == [("A", "onlyA", "n"), ("B", "all", None)]


def test_conform_schema_renames_legacy_and_adds_nulls(spark):
    df = spark.createDataFrame([("p1", "extra")], "placement string, junk string")
    out = cols.conform_schema(df, {"placement_name": "string", "buy_rate": "double"}, {"placement": "placement_name"})
    assert out.columns == ["placement_name", "buy_rate"]
    assert _rows(out) == [("p1", None)]


def test_prune_zero_columns_matches_pandas(spark, tiny_dir):
    got = conform.prune_zero_columns(spark, tiny_dir)
    pdf = duckdb_result("SELECT * FROM ad_delivery", tiny_dir)
    dropped = [m for m in conform.METRICS if not (pd.to_numeric(pdf[m], errors="coerce").fillna(0) != 0).any()]
    assert set(got.columns) == {"source_key", "day", "placement", *conform.METRICS} - set(dropped)
    assert got.count() == len(pdf)


def _plain_pattern_rules(dictionary: pd.DataFrame, rules: pd.DataFrame, kind: str) -> pd.DataFrame:
    """The pattern recode rules applied row by row in plain Python, rule order by rule_id."""
    out = dictionary.copy()
    for _, r in rules[rules["function"] == kind].sort_values("rule_id").iterrows():
        col = r["column_name"]
        sel_col, sel_vals = (r["selection"].split("::")[0], r["selection"].split("::")[1].split("|")) \
            if isinstance(r["selection"], str) else (None, None)
        for i, row in out.iterrows():
            v = row[col]
            if kind == "Strip":
                if isinstance(v, str):
                    out.at[i, col] = v.replace(r["new_value"], "")
            elif kind == "Select":
                if row[sel_col] in sel_vals and v == r["value"]:
                    out.at[i, col] = r["new_value"]
            elif kind == "Set":
                if row[sel_col] in sel_vals:
                    out.at[i, col] = r["new_value"]
            elif kind == "Append":
                if row[sel_col] in sel_vals and isinstance(v, str) and not v.endswith(r["new_value"]):
                    out.at[i, col] = v + r["new_value"]
    return out


@pytest.mark.parametrize("kind", ["Select", "Set", "Append", "Strip"])
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_translation_rules_match_plain_python(spark, tiny_dir, odd_dir, kind, folder):
    base = tiny_dir if folder == "tiny" else odd_dir
    got = getattr(conform, f"translate_{kind.lower()}")(spark, base)
    d = duckdb_result("SELECT dictionary, placement_name, edited_at, "
                      + ", ".join(conform.TRANSLATED_COLUMNS) + " FROM placement_dictionary", base)
    d = d.astype(object).where(d.notna(), None)
    rules = duckdb_result("SELECT * FROM recode_rules", base)
    want = _plain_pattern_rules(d, rules, kind)
    assert rows_of(got.toPandas(), got.columns) == rows_of(want, got.columns)
