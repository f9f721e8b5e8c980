"""The shared work folder comes from the session; only a local session may fall back to a temp folder."""

from __future__ import annotations

import threading

import pytest

from carelake.session import run_together, shared_dir, work_path


class _Missing:
    def isDefined(self):
        return False


class _Context:
    def __init__(self, master):
        self.master = master
        self._jsc = self

    def sc(self):
        return self

    def getCheckpointDir(self):
        return _Missing()


class _Conf:
    def get(self, key, default=None):
        return default


class _Session:
    """A stand-in session on a cluster master with no checkpoint folder configured."""

    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_cluster_without_shared_folder_is_an_error():
    with pytest.raises(ValueError):
        shared_dir(_Session("yarn"))


def test_configured_folder_is_used(spark):
    base = shared_dir(spark)
    path = work_path(spark, "job")
    assert path.startswith(base + "/job-")
    assert work_path(spark, "job") != path


def test_independent_steps_run_together(spark):
    both = threading.Barrier(2, timeout=60)

    def step(n):
        both.wait()  # passes only while the other step runs too
        return spark.range(n).count()

    assert run_together(spark, lambda: step(3), lambda: step(5)) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_together(spark, lambda: 1, lambda: 1 // 0)
