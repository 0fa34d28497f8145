"""Where jobs keep what they write: folders under the work folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from orderwatch.session import fingerprint, work_dir
from orderwatch.sources.tables import TABLES, table_path


# Raise it when stored tables change their columns or meaning.
LAYOUT = "6"


def lasting_dir(spark: SparkSession, folder: str) -> str:
    """``<work folder>/orderwatch/<digest of the folder's name>``: for tables that go
    on while exports are added to the folder."""
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    name = os.path.abspath(local) if os.path.exists(local) else folder.rstrip("/")
    return f"{work_dir(spark)}/orderwatch/{hashlib.sha1(f'{LAYOUT} {name}'.encode()).hexdigest()[:16]}"


def job_dir(spark: SparkSession, folder: str) -> str:
    """``<work folder>/orderwatch/<digest of inputs and layout>``.

    Results derived from the same inputs in the same layout share a folder, so
    an expensive fold (the tracker backfill) is reused and resumed, never
    mixed with results of other inputs.
    """
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    name = os.path.abspath(local) if os.path.exists(local) else folder
    paths = [table_path(name, t) for t in TABLES]
    return f"{work_dir(spark)}/orderwatch/{fingerprint(spark, paths, LAYOUT)}"
