"""Session helpers: the shared working folder where jobs keep their outputs.

Jobs that write tables, models or stream checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``.  Only a session on a
local master without that setting gets a private temporary folder, since a
machine-local folder is not visible to the executors of a real cluster.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting one only on a local master."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; jobs need a shared folder to write to"
        )
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="tabml-")
        spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK[app])
    return _LOCAL_FALLBACK[app]


def _folder_key(data_dir: str) -> str:
    """Short name of an input folder; a URI stands as it is, a local path is made absolute."""
    full = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(full.rstrip("/").encode()).hexdigest()[:12]


def workspace(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for the outputs of jobs over ``data_dir`` in this application.

    The application id keeps concurrent or later sessions from sharing
    outputs; the hash of the input folder keeps inputs apart.
    """
    key = _folder_key(data_dir)
    app = spark.sparkContext.applicationId
    return "/".join([checkpoint_root(spark), "tabml", app, key, *parts])


def shared_workspace(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for state that outlives one application (lifecycle fingerprints, its registry).

    Keyed by the input folder only, so a later run over the same inputs sees
    what an earlier run recorded.
    """
    key = _folder_key(data_dir)
    return "/".join([checkpoint_root(spark), "tabml", "shared", key, *parts])


def fresh_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A new, never used folder under the workspace (for one run of a job)."""
    return workspace(spark, data_dir, *parts, uuid.uuid4().hex[:12])


def scratch_dir(spark: SparkSession) -> str:
    """A new, never used folder for the intermediate tables of one step, whatever its input."""
    return "/".join([checkpoint_root(spark), "tabml", spark.sparkContext.applicationId, "steps", uuid.uuid4().hex])
