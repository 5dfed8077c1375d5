"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import tempfile

import pytest

from data_folders import table_dir
from tessera.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tessera-tests-")
    session = build_session("local[4]", 4, checkpoint_dir=checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return table_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return table_dir("odd")
