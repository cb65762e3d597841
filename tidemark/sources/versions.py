"""Tables updated one security at a time, without rewriting or deleting files.

A table is a folder. Each step that updates it writes all rows of the
securities it touches to a folder of its own below ``rows/``, and last a single
small file below ``steps/`` that names the step and those securities. A security's
rows are those of the latest step that names it, so readers see all of a step or
nothing of it, and a step that was stopped leaves no trace in the table. One
writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.files import path_exists

STEP_SCHEMA = "step string, part string, code string"


def _steps(spark: SparkSession, root: str) -> DataFrame:
    if not path_exists(spark, f"{root}/steps"):
        return spark.createDataFrame([], STEP_SCHEMA)
    return spark.read.schema(STEP_SCHEMA).parquet(f"{root}/steps/*")


def part_of(spark: SparkSession, root: str, step: str) -> str | None:
    """The folder name of a finished step; None if it has yet to run."""
    found = _steps(spark, root).where(F.col("step") == step).agg(F.max("part")).first()
    return found[0]


def new_part(spark: SparkSession, root: str) -> str:
    """A folder name for the next step, later in text order than all before."""
    last = _steps(spark, root).agg(F.max("part")).first()[0]
    return f"{int(last.split('-')[0]) + 1 if last else 0:08d}-{uuid.uuid4().hex[:12]}"


def replace(root: str, step: str, part: str, rows: DataFrame, codes: DataFrame | None = None) -> None:
    """Replace all rows of the securities in ``codes`` by ``rows``.

    Without ``codes``, those of ``rows`` are replaced. A code in ``codes`` that
    has no rows leaves the table.
    """
    spark = rows.sparkSession
    rows.repartition("code").sortWithinPartitions("code", "date").write.parquet(f"{root}/rows/{part}")
    if codes is None:
        codes = spark.read.schema("code string").parquet(f"{root}/rows/{part}")
    # The row without a code marks the step as done even if it touched nothing.
    named = codes.select("code").distinct().unionByName(spark.createDataFrame([(None,)], "code string"))
    (named.select(F.lit(step).alias("step"), F.lit(part).alias("part"), "code")
     .coalesce(1).write.parquet(f"{root}/steps/{part}"))


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return _steps(spark, root).where("code is not null").groupBy("code").agg(F.max("part").alias("part"))


def current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The table as of its last finished step.

    Only folders that still hold some security's latest rows are read; there
    are never more of those than securities.
    """
    latest = _latest(spark, root)
    used = sorted(r["part"] for r in latest.select("part").distinct().collect())
    if not used:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*[f"{root}/rows/{part}" for part in used])
    if len(used) == 1:
        return rows
    part = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    return (rows.withColumn("part", part).join(F.broadcast(latest), ["code", "part"], "left_semi")
            .select(*schema.fieldNames()))


def update(spark: SparkSession, root: str, step: str, schema: T.StructType,
           find: Callable[[DataFrame], DataFrame], enter: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Apply one step to the table and return its changes, rows with a ``code``.

    ``find`` gets the table and returns the changes; ``enter`` gets the rows of
    the changed securities with the changes, and returns their new rows. Only
    these securities are written. A step that is done already is not repeated:
    its changes are read again.
    """
    part = part_of(spark, root, step)
    if part is None:
        part, saved = new_part(spark, root), current(spark, root, schema)
        find(saved).write.parquet(f"{root}/changes/{part}")
        changes = spark.read.parquet(f"{root}/changes/{part}")
        codes = changes.select("code").distinct()
        touched = saved.join(F.broadcast(codes), "code", "left_semi")
        replace(root, step, part, enter(touched, changes), codes)
    return spark.read.parquet(f"{root}/changes/{part}")


def superseded(spark: SparkSession, root: str) -> list[str]:
    """Folders whose rows have all been replaced since. They can be deleted
    once nobody reads an older state of the table."""
    every = {r["part"] for r in _steps(spark, root).select("part").distinct().collect()}
    used = {r["part"] for r in _latest(spark, root).select("part").distinct().collect()}
    return [f"{root}/rows/{part}" for part in sorted(every - used)]
