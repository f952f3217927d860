"""Append-only landing folders that support batch and streaming reads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.times import PRECISE_TIME_FORMAT

# A line that does not match the declared schema indicates a corrupt file rather than a bad record, so fail fast.
_FORMAT_OPTIONS = {
    "json": {"timestampNTZFormat": PRECISE_TIME_FORMAT, "mode": "FAILFAST"},
    "parquet": {},
}


@dataclass(frozen=True)
class LandingFolder:
    spark: SparkSession
    path: str
    schema: str
    file_format: str = "json"

    def land(self, df: DataFrame) -> None:
        df.write.options(**_FORMAT_OPTIONS[self.file_format]).save(
            self.path, self.file_format, mode="append"
        )

    def read(self) -> DataFrame:
        return self.spark.read.load(
            self.path,
            self.file_format,
            self.schema,
            **_FORMAT_OPTIONS[self.file_format]
        )

    def watch(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the folder's existing and newly arriving files as a stream."""
        rate_limit_options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        return self.spark.readStream.load(
            self.path,
            self.file_format,
            self.schema,
            **_FORMAT_OPTIONS[self.file_format],
            **rate_limit_options
        )
