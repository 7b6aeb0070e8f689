from types import SimpleNamespace

import pytest

from lodestar.session import checkpoint_root


def _session(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, getConf=lambda: {})
    return SimpleNamespace(sparkContext=context, conf={})


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_cluster_without_a_shared_folder_is_refused(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_session(master))
