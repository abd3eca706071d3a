"""Tree explosion, the entity id chain and positional naming, against plain-Python walks of the same input."""

import json

import pytest

from spendlens.plans import reshape
from spendlens.tables import Tables


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_widened_arrays_keep_every_element(spark, tiny_dir, odd_dir, folder):
    base = tiny_dir if folder == "tiny" else odd_dir
    got = {r.obs_id: r.asDict() for r in reshape.widen_asset_arrays(spark, base).collect()}
    src = Tables(spark, base).title_observations.select("obs_id", "publishers", "developers", "genres").collect()
    assert len(got) == len(src)
    for column, prefix, pick in [("publishers", "publisher", lambda v: v), ("developers", "developer", lambda v: v),
                                 ("genres", "genre", lambda v: None if v is None else v.description)]:
        width = max(len(r[column] or []) for r in src)
        assert [c for c in next(iter(got.values())) if c.startswith(prefix + "_")] == \
            [f"{prefix}_{i + 1}" for i in range(width)]
        for r in src:
            values = [pick(v) for v in (r[column] or [])]
            values += [None] * (width - len(values))
            assert [got[r.obs_id][f"{prefix}_{i + 1}"] for i in range(width)] == values
