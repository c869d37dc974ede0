"""The checkpoint folder: shared storage on a cluster, a temporary folder only in local runs."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tessera.session import checkpoint_base


def session(master: str, folder: str | None = None):
    nothing = SimpleNamespace(get=lambda key, default=None: default)
    set_to = []
    context = SimpleNamespace(master=master, getConf=lambda: nothing, getCheckpointDir=lambda: folder,
                              setCheckpointDir=set_to.append)
    return SimpleNamespace(conf=nothing, sparkContext=context), set_to


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_a_cluster_needs_a_shared_folder(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_base(session(master)[0])
    assert checkpoint_base(session(master, "hdfs://store/work/")[0]) == "hdfs://store/work"


def test_a_local_run_gets_a_folder_of_its_own():
    local, set_to = session("local[4]")
    assert [checkpoint_base(local)] == set_to
