"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from paysight.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df once under the shared folder and return a scan of the written table.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    later steps that use the table more than once do not repeat the work.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
