"""The output folder: the session's setting wins, a fallback only fills a gap."""

import pytest

from topupflow.sources import ensure_work_root, new_run_dir, work_root


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self):
        self.checkpoint_dir = None

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


class _Session:
    """A stand-in for a session, made up for the test; only conf and checkpoints matter."""

    def __init__(self, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context()


def test_a_named_shared_folder_wins():
    session = _Session({"spark.checkpoint.dir": "/shared/ckpt/"})
    assert ensure_work_root(session, "/tmp/fallback") == "/shared/ckpt"
    assert "spark.topupflow.warehouse" not in session.conf.values
    assert session.sparkContext.checkpoint_dir is None


def test_the_fallback_fills_a_gap_without_touching_the_checkpoint_setting():
    session = _Session({})
    assert ensure_work_root(session, "/tmp/fallback") == "/tmp/fallback"
    assert session.conf.values == {"spark.topupflow.warehouse": "/tmp/fallback"}
    assert session.sparkContext.checkpoint_dir == "/tmp/fallback"


def test_no_folder_at_all_is_an_error():
    with pytest.raises(ValueError):
        work_root(_Session({}))


def test_run_folders_are_new_every_time():
    session = _Session({"spark.topupflow.warehouse": "/shared/w"})
    a, b = new_run_dir(session, "job"), new_run_dir(session, "job")
    assert a != b and a.startswith("/shared/w/topupflow/job/")
