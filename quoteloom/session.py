"""Session settings and the shared work area that jobs write to.

Jobs write staged batches, run status, rejects and serving tables under the
shared folder the cluster names in ``spark.checkpoint.dir``, so that every
executor sees the same files and a lost executor never takes state with it.
Only in a local session without that setting, as in tests, is a private
temporary folder chosen and registered as the checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def pin_utc(spark: SparkSession) -> SparkSession:
    """Make date <-> timestamp conversions mean UTC calendar days.

    Serving dates are midnight UTC instants and "UTC calendar date of an
    instant" appears in every job, so the session zone must be UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up locally when missing.

    ``spark.checkpoint.dir`` cannot be changed on a running session, so when
    it is missing a private temporary folder is registered with
    ``SparkContext.setCheckpointDir`` instead.  On a cluster such a folder would
    be another one on each machine, so there the setting is required.
    """
    base = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all machines of the cluster share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quoteloom-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused, never cleared."""
    return f"{shared_dir(spark)}/quoteloom/{job}/{uuid.uuid4().hex}"


def child(path: str, *parts: str) -> str:
    """Join path parts with '/', which works for local paths and URIs alike."""
    return "/".join([path.rstrip("/"), *parts])
