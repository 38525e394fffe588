"""Intermediate tables in the session's shared folder."""

from pyspark.sql import DataFrame

from hourtally.plans.workspace import fresh_folder


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """The table, written once and read back.

    Cuts the lineage as ``checkpoint()`` does, but compressed, and the planner
    learns the true size.  A checkpoint keeps the estimate of the plan it replaces,
    which grows beyond all bounds over many rounds of joins.
    """
    folder = fresh_folder(table.sparkSession, purpose)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
