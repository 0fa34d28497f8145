"""Tables written between the steps of a job."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.session import file_system, work_dir

_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def settled(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then start from files that every executor can read, so a lost
    executor never repeats the work before this point. Each call writes a
    folder of its own. Inside a ``tidy`` function it goes when the function is
    done; others stay until the shared folder is cleared, like Spark's checkpoints.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/llm/{uuid.uuid4().hex}"
    if (passing := _passing.get()) is not None:
        passing.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tidy(make: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``make`` with its result settled, and the tables settled on the way removed."""
    @wraps(make)
    def made(docs: DataFrame, *args, **options) -> DataFrame:
        outer, inner = _passing.get(), []
        _passing.set(inner)
        try:
            result = make(docs, *args, **options)
            _passing.set(outer)
            return settled(result)
        finally:
            _passing.set(outer)
            for path in inner:
                files, where = file_system(docs.sparkSession, path)
                files.delete(where, True)

    return made


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` written once with ``_row``, a number of its own for every row.

    Numbers rise with doc_id, so the smallest number of a group is its smallest
    doc_id. Rows without a doc_id come last; those that share one follow a hash
    of their text.
    """
    order = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return settled(order.withColumn("_row", F.monotonically_increasing_id()))
