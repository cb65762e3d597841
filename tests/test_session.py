"""Where jobs put their tables."""

from types import SimpleNamespace

import pytest

from tidemark.session import checkpoint_root


def session(master, **conf):
    """Only what the function asks a session for."""
    registered = []
    context = SimpleNamespace(master=master, setCheckpointDir=registered.append,
                              getCheckpointDir=lambda: registered[-1] if registered else None)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(
        get=lambda key, *default: {"spark.sql.warehouse.dir": "/wh", **conf}.get(key, *default)))


def test_a_cluster_must_name_a_shared_folder():
    for master in ("yarn", "spark://host:7077", "local-cluster[3,2,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            checkpoint_root(session(master))
        assert checkpoint_root(session(master, **{"spark.checkpoint.dir": "s3a://b/shared/"})) == "s3a://b/shared"
    for master in ("local", "local[*]", "local[8]"):
        assert checkpoint_root(session(master)).startswith("/wh/")
