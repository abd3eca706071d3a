"""Delivered names matched to planned ones through rare and common words."""

import random
import re

from spendlens.plans.quality import NAME_STOP_WORDS, match_placement_names_of


def words(name):
    return set(re.findall("[a-z0-9]+", name.lower())) - set(NAME_STOP_WORDS)


def test_tiers_of_common_words_lose_no_best_match(spark):
    pick = random.Random(5)
    name = lambda: "_".join([f"Camp{pick.randrange(25)}", *(f"{kind} {pick.randrange(most)}{kind}" for kind, most in (("vendor", 4), ("land", 3), ("of", 2)))][:pick.randint(1, 4)])
    plan = [(i, name()) for i in pick.sample(range(1000), 150)]
    delivered = [name() + pick.choice(["_x", "_Y z", ""]) for _ in range(200)] + ["nothing alike", None]
    found = match_placement_names_of(spark.createDataFrame([(d,) for d in delivered], "placement string"),
                                     spark.createDataFrame(plan, "plan_row_id long, placement_name string"), tiers=(3, 20)).collect()
    wanted = set()
    for d in {d for d in delivered if d} - {p for _, p in plan}:
        score, _, planned = min((-len(words(d) & words(p)), i, p) for i, p in plan)
        if score:
            wanted.add((d, planned, -score))
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)
