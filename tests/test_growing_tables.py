"""Tables that runs build on: stops between any two steps, files offered again, empty partition values."""

from __future__ import annotations

import pytest
from celltrace.plans import users
from tests.conftest import data_dir


class Stopped(Exception):
    pass


def stop(*_args, **_kwargs):
    raise Stopped


def test_live_merges_build_on_each_other(spark, tmp_path, monkeypatch):
    row = "user_id long, name string, email string, ts long"
    first = spark.createDataFrame([(i, f"n{i}", None, 10) for i in range(200)], row)
    delivery = lambda *rows: spark.createDataFrame([(*r, 1) for r in rows], row + ", batch_id long")
    users.merge_delivery(delivery((1, "new", "e", 20), (2, "old", "e", 5), (300, "more", "e", 1), (4, "none", "e", None)), 1, "live_check", str(tmp_path), first)
    before = sorted(map(tuple, spark.table("live_check").select(users.LIVE_COLUMNS).collect()))
    files = {r[0] for r in spark.table("live_check").selectExpr("input_file_name()").distinct().collect()}
    assert len(before) == 201 and before[1] == (1, "new", "e", 20, 1) and before[2] == (2, "n2", None, 10, 0)
    with monkeypatch.context() as m:
        m.setattr(users, "sub_folders", stop)
        with pytest.raises(Stopped):
            users.merge_delivery(delivery((1, "lost", "e", 30)), 2, "live_check", str(tmp_path))
    assert sorted(map(tuple, spark.table("live_check").select(users.LIVE_COLUMNS).collect())) == before
    after = users.merge_delivery(delivery((1, "tie", "e", 20)), 3, "live_check", str(tmp_path)).collect()
    assert {tuple(r) for r in after} ^ set(before) == {(1, "new", "e", 20, 1), (1, "tie", "e", 20, 3)}
    kept = {r[0] for r in spark.table("live_check").selectExpr("input_file_name()").distinct().collect()} & files
    assert len(kept) == len(files) - 1  # only the bucket of user 1 was written again
