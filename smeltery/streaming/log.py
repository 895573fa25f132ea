"""A streaming sink that writes one partition per micro-batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from smeltery.sources import files


@dataclass(frozen=True)
class BatchLog:
    """A Parquet table partitioned by ``batch_id``; a replayed batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the output of one micro-batch to its partition."""
        df.write.parquet(
            files.join_path(self.path, f"batch_id={batch_id}"), mode="overwrite"
        )

    def read(self) -> DataFrame:
        """Read all batches written so far."""
        schema = f"{self.schema}, batch_id bigint"
        if not files.exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(self.path)
