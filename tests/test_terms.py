"""Buy terms, updated facts and landed files against the same figures computed another way."""

from collections import Counter
from math import isclose

from pyspark.sql import functions as F

from spendlens.plans import costing, terms, updates
from spendlens.sources.runs import RunLog
from spendlens.tables import Tables


def test_plan_terms_price_like_a_dictionary_that_holds_them(spark, odd_dir, tmp_path):
    t = Tables(spark, odd_dir)
    agreed = terms.plan_terms(t.plan_placements)
    taken = t.placement_dictionary.join(agreed, F.col("placement_name") == F.col("planned_name"), "left").withColumns(
        {c: F.when(F.col("terms").isNotNull(), F.col(f"terms.{c}")).otherwise(F.col(c)) for c in terms.TERMS})
    facts = costing.costed(t.ad_delivery, taken, t.budget_lines)
    expected = {(r.source_key, r.placement): r.cost for r in
                facts.groupBy("source_key", "placement").agg(F.sum("net_cost").alias("cost")).collect()}
    found = terms.audit_buy_terms(spark, odd_dir).collect()
    assert found and len({(r.source_key, r.placement) for r in found}) == len(found)
    assert all(isclose(r.plan_cost, expected[r.source_key, r.placement], abs_tol=1e-6) for r in found)
    assert all(r.differs == [c for c in terms.TERMS if c in r.differs] for r in found)


def test_updated_facts_equal_a_full_run(spark, odd_dir, tmp_path):
    out = str(tmp_path / "facts")
    assert updates.write_costed_update(spark, odd_dir, out, updates.LOADED_BEFORE)
    before = RunLog(spark, out).read("facts", latest=True)
    assert updates.write_costed_update(spark, odd_dir, out)
    assert not updates.write_costed_update(spark, odd_dir, out)
    after = RunLog(spark, out).read("facts", latest=True)
    rows = lambda facts: Counter((r.source_key, r.day, r.placement, round(r.net_cost_final, 4)) for r in facts.collect())
    assert rows(after) == rows(updates.costed_as_of(spark, odd_dir))
    figures = lambda changes: {r.plan_key: tuple(round(x, 4) for x in r[1:]) for r in changes.collect()}
    assert figures(updates.plan_key_changes(before, after)) == figures(updates.update_costed_facts(spark, odd_dir))
