"""Results between the steps of an operator."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from shelfscan.workspace import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """The same rows, read from a table in the cluster's shared folder.

    Later steps start from the written files: a lost executor costs no earlier step, and
    a loop's plan doesn't grow.
    """
    path = f"{shared_dir(df.sparkSession)}/steps/{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
