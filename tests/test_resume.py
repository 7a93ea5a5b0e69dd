"""Resumable and streaming jobs: stopped part-way, restarted, and compared with one full run."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
from celltrace.plans import users
from celltrace.sources import lake
from celltrace.streaming import users as user_streams
from tests.conftest import assert_same_bag, data_dir, duck


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _scratch():
    return tempfile.mkdtemp(prefix="celltrace-resume-")


def _split_files(src: str, n: int, sort_col: str | None = None) -> str:
    """Copy a Parquet table into ``n`` files, in arrival order, to feed a stream."""
    table = pq.read_table(src)
    if sort_col:
        table = table.sort_by(sort_col)
    out = _scratch()
    step = (table.num_rows + n - 1) // n
    for i in range(n):
        pq.write_table(table.slice(i * step, step), os.path.join(out, f"part-{i:03d}.parquet"))
    return out


def test_user_batches_resume(spark):
    d = data_dir("odd")
    stored, updates = lake.read_users(spark, d), lake.read_user_updates(spark, d)
    root = _scratch()
    users.apply_batches(stored, updates, root, "users_resume_check", max_batches=4)
    out = users.apply_batches(stored, updates, root, "users_resume_check")
    assert_same_bag(out.collect(), duck(d).execute(users.LATEST_USER_VERSION_SQL).fetchall())


def test_user_stream_with_restart(spark):
    d = data_dir("odd")
    src = _split_files(f"{d}/user_updates.parquet", 6, sort_col="batch_id")
    root, ckpt = _scratch(), _scratch()
    stored = lake.read_users(spark, d)
    staged = _scratch()
    os.rename(os.path.join(src, "part-005.parquet"), os.path.join(staged, "part-005.parquet"))
    user_streams.merge_update_stream(user_streams.update_stream(spark, src, 2), stored, root, "u_stream", ckpt)
    os.rename(os.path.join(staged, "part-005.parquet"), os.path.join(src, "part-005.parquet"))
    out = user_streams.merge_update_stream(user_streams.update_stream(spark, src, 2), stored, root,
                                           "u_stream", ckpt)
    assert_same_bag(out.collect(), duck(d).execute(users.LATEST_USER_VERSION_SQL).fetchall())
