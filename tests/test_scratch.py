"""Working folders live under the session's checkpoint folder."""

from __future__ import annotations

from colscrub.plans.scratch import checkpoint_root, fresh_folder


def test_fresh_folders_are_unique_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")
