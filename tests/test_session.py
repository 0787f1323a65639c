import pytest

from aerograph.session import CHECKPOINT_CONF, checkpoint_root


class _Context:
    def __init__(self, master):
        self.master = master
        self.dirs = []

    def setCheckpointDir(self, path):
        self.dirs.append(path)

    def getCheckpointDir(self):
        return self.dirs[-1] if self.dirs else None


class _Session:
    """A stand-in with only what the checkpoint helper reads."""

    def __init__(self, master, conf=None):
        self.conf = conf or {}  # read only, as in a running session
        self.sparkContext = _Context(master)


def test_the_configured_folder_is_used():
    session = _Session("yarn", {CHECKPOINT_CONF: "hdfs:///shared/ckpt"})
    assert checkpoint_root(session) == "hdfs:///shared/ckpt"
    assert session.sparkContext.dirs == ["hdfs:///shared/ckpt"]


def test_a_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(ValueError):
        checkpoint_root(_Session("yarn"))


def test_a_local_session_gets_a_private_folder():
    session = _Session("local[2]")
    root = checkpoint_root(session)
    assert checkpoint_root(session) == root and session.sparkContext.dirs == [root]
