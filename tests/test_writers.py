"""Jobs that write tables: a run that stops midway is completed by the next one."""

import datetime as dt

import pytest

from spendlens.plans import cleaning
from spendlens.sources.runs import RunLog
from spendlens.tables import read_table


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_refresh_goes_on_with_the_next_source(spark, tiny_dir, tmp_path, monkeypatch):
    out, write, written = str(tmp_path / "refreshed"), RunLog.write, []

    def stops_at_third(self, tables, batch="", part="", **rest):
        if len(written) == 2:
            raise RuntimeError("stopped on purpose by the test")
        written.append(part)
        return write(self, tables, batch, part, **rest)

    monkeypatch.setattr(RunLog, "write", stops_at_third)
    with pytest.raises(RuntimeError, match="stopped on purpose"):
        cleaning.write_refreshed_delivery(spark, tiny_dir, out)
    monkeypatch.setattr(RunLog, "write", lambda self, tables, batch, part: (written.append(part), write(self, tables, batch, part)))
    whole = cleaning.write_refreshed_delivery(spark, tiny_dir, out)
    assert len(written) == len(set(written)) == read_table(spark, tiny_dir, "ad_delivery").select("source_key").distinct().count()
    wanted = cleaning.refresh_trailing_window(spark, tiny_dir)
    assert same_rows(whole.select(*wanted.columns), wanted)
