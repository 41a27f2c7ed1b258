"""Cut a job's lineage with a table in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from telestore.workspace import new_run_dir


def stored(df: DataFrame, name: str, *by: str) -> DataFrame:
    """``df`` computed once, written to the session's shared folder and read back.

    A filter on the columns ``by`` then reads only the rows it needs.

    Later steps read the written table, so neither their number nor a lost
    executor makes earlier steps run again.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
