"""The cut of a long lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gatehouse.operators.tables import shared_folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder and read back, so that a lost executor costs no earlier step."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()
