"""Streams, dates and package shipping behave the same however tables and sessions are set up."""

import numpy as np

from tabspark import session


def test_package_is_zipped_locally_with_a_remote_checkpoint_folder(spark, monkeypatch):
    added = []
    monkeypatch.setattr(session, "_SHIPPED", set())
    monkeypatch.setattr(session, "checkpoint_root", lambda _: "hdfs://name/checkpoints")
    monkeypatch.setattr(type(spark.sparkContext), "addPyFile", lambda _, path: added.append(path))
    session.ship_package(spark)
    assert len(added) == 1 and added[0].startswith("/")
    assert np.fromfile(added[0], np.uint8)[:2].tobytes() == b"PK"
