"""The work folder lies on storage that every executor can reach."""

from __future__ import annotations

import pytest

from aerolog.session import warehouse_work_folder


def test_a_cluster_refuses_a_machines_own_disk():
    assert warehouse_work_folder("local[8]", "file:/tmp/w") == "file:/tmp/w/aerolog-work"
    assert warehouse_work_folder("yarn", "hdfs://store/w") == "hdfs://store/w/aerolog-work"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        warehouse_work_folder("yarn", "file:/tmp/w")
