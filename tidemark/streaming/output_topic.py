"""A topic of minute counts, kept as a table: of each key the last record counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.workdir import path_exists


def minute_record(minute: Column, count: Column) -> Column:
    """'{"timestamp":"<minute>","count":<n>}' in this order."""
    return F.to_json(F.struct(minute.alias("timestamp"), count.cast("bigint").alias("count")))


class OutputTopic:
    """Records keyed by minute, one set for each ``owner`` (a consumer group or a topic).

    Each batch's records lie in a folder of their own, so publishing a batch again replaces
    them, and a later batch's record replaces an earlier one with the same key.
    """

    def __init__(self, spark: SparkSession, path: str, owner: str = "group_id"):
        self.spark = spark
        self.path = path
        self.owner = owner

    def publish(self, counts: DataFrame, batch_id: int) -> None:
        """Write a record for every row of ``counts``: owner, minute and count."""
        records = counts.select(self.owner, F.col("minute").alias("key"),
                                minute_record(F.col("minute"), F.col("count")).alias("value"))
        records.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def batches(self) -> DataFrame:
        """Every record written, with its batch."""
        schema = f"{self.owner} string, key string, value string, batch_id bigint"
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def read(self) -> DataFrame:
        """The last record of every key."""
        return self.batches().groupBy(self.owner, "key").agg(F.max_by("value", "batch_id").alias("value"))
