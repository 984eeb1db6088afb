"""Written intermediate tables: they cut lineage and survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.session import work_area


class Stages:
    """A folder of intermediate Parquet tables for one run, in the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_area(spark, name)

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return the written table."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
