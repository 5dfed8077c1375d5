"""Folders of test tables below the one that TEST_DATA_DIR names."""

from __future__ import annotations

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    """Folder of one data set below the test data root, such as 'sf0.01' or 'odd'."""
    return os.path.join(data_root(), name)
