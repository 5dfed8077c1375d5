"""Where jobs keep the tables they store.

Stored tables live below the shared folder the cluster names in
``spark.checkpoint.dir``.  Nothing is ever written to a machine-local temporary
folder, so a lost executor never takes a stored table with it.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    A session that names none uses a folder below its warehouse, which driver and
    executors share as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints").rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for one application's stored tables: ``<root>/tessera/<app id>/<parts>``."""
    app = spark.sparkContext.applicationId
    return "/".join([checkpoint_root(spark), "tessera", app, *parts])


def fingerprint(text: str) -> str:
    """Short stable name for a folder derived from a description of sources."""
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


_lock = threading.Lock()
_model_locks: dict[tuple[str, str, str], threading.Lock] = {}
_stored: dict[tuple[str, str, str], str] = {}


def _lock_of(key: tuple[str, str, str]) -> threading.Lock:
    """One lock per model: different models can be built at the same time, each of them once."""
    with _lock:
        return _model_locks.setdefault(key, threading.Lock())


def stored_once(
    spark: SparkSession, kind: str, source: str, build: Callable[[str], None]
) -> str:
    """Store a model built from ``source`` once per application and return its folder.

    ``source`` describes the source tables' files, so a rewritten source is loaded anew.

    ``build(folder)`` writes the model's tables into ``folder``.  Later callers in the
    same application read the stored tables instead of recomputing the whole load,
    as a team loads a warehouse once and then runs its reports against it.
    """
    key = (spark.sparkContext.applicationId, kind, source)
    with _lock_of(key):
        folder = _stored.get(key)
        if folder is None:
            folder = job_folder(spark, kind, fingerprint(source))
            build(folder)
            _stored[key] = folder
    return folder


def refresh_stored(
    spark: SparkSession, kind: str, source: str, build: Callable[[str], None]
) -> str:
    """Rebuild the application's stored model of ``source`` in place and return its folder.

    ``build`` overwrites every table, so a rerun (also after a stop part way) leaves
    the same tables; later readers in the application see the refreshed model.
    """
    key = (spark.sparkContext.applicationId, kind, source)
    with _lock_of(key):
        folder = job_folder(spark, kind, fingerprint(source))
        _stored.pop(key, None)
        build(folder)
        _stored[key] = folder
    return folder


def new_version_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run of a job that writes a new table state."""
    import uuid

    return job_folder(spark, kind, uuid.uuid4().hex[:12])
