"""Where jobs keep what they write: outputs, saved models, stream checkpoints.

Jobs that take explicit output paths use them as given.  The query entry points
that only receive a tables folder derive their output folders from the shared
folder the cluster names in ``spark.checkpoint.dir`` (read from the session), so
every executor sees the same files and a lost executor loses nothing.  Only a
``local`` master without that setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

from shelfscan import __version__

_LOCAL_SCRATCH: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; also registers it for ``checkpoint()``."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_SCRATCH.get(id(context))
    if not path:
        if not (context.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        path = _LOCAL_SCRATCH[id(context)] = tempfile.mkdtemp(prefix="shelfscan-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def dataset_dir(spark: SparkSession, tables_dir: str) -> str:
    """A folder, under the shared folder, that belongs to one input dataset.

    The library version is part of the name, so saved models, stream checkpoints
    and versioned tables written by another version are never picked up.
    """
    norm = os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir
    slug = re.sub(r"[^A-Za-z0-9.]+", "_", norm.rstrip("/").split("/")[-1])[:40]
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return os.path.join(shared_dir(spark), "shelfscan", f"{slug}-{digest}-v{__version__}")


def job_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    return os.path.join(dataset_dir(spark, tables_dir), *parts)
