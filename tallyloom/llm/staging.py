"""Intermediate results written once and read back.

A staged table cuts the lineage: a lost executor costs a re-read of shared
files, never a rerun of the Python work before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyloom.sources.workspace import fresh_folder

#: Settings for the time of a write. The first lets Spark delete a query's shuffle files once it ends; else they
#: stay until the driver collects garbage. The second bounds what Python processes get at once, and so their memory.
_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def staged(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as Parquet under the session's checkpoint folder.

    The shuffle files behind them go at once, as nothing reads them again.
    """
    spark = rows.sparkSession
    path = fresh_folder(spark, name)
    usual = {key: spark.conf.get(key, None) for key in _SETTINGS}
    try:
        for key, value in _SETTINGS.items():
            spark.conf.set(key, value)
        rows.write.parquet(path)
    finally:
        for key, value in usual.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return spark.read.schema(rows.schema).parquet(path)
