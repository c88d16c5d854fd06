"""Read an input table as a stream and write a stream to a ``BatchLog``."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rationlens.operators.partitioning import compute_partition_count
from rationlens.sources import files
from rationlens.sources.batch_log import BatchLog, Table
from rationlens.sources.scratch import materialize
from rationlens.sources.tables import SCHEMAS, read_table, table_path

BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class StreamRun:
    """A streaming job that stores its tables and checkpoint under ``root``.

    By default it processes the backlog in about ``batches`` micro-batches (more if they would be too large) and
    returns. With an ``interval`` such as '1 minute' it keeps running and processes new data at that trigger interval.
    """

    spark: SparkSession
    root: str
    batches: int = BATCHES
    interval: str | None = None

    def open(self, data_dir: str, table: str, columns: Sequence[str]) -> DataFrame:
        """Read the given columns of a table as a stream, using its declared schema.

        A directory is monitored in place, so files added to it arrive as new batches. A single file is split into
        smaller files under ``root``, because Spark never splits a file across batches. If the file has changed by
        the next call, its new rows are appended. A single file cannot be used with a trigger interval.
        """
        source_path = table_path(data_dir, table)
        if not files.is_directory(self.spark, source_path):
            if self.interval:
                raise ValueError(
                    f"A stream that keeps running needs a folder of files, but {source_path} is a single file."
                )
            df = read_table(self.spark, data_dir, table).select(*columns)
            source_path = self._cut_into_files(
                df, files.get_file_version(self.spark, source_path)
            )
        backlog = (
            0 if self.interval else files.count_data_files(self.spark, source_path)
        )
        files_per_batch = (
            min(math.ceil(backlog / self.batches), MAX_FILES_PER_BATCH)
            if backlog
            else MAX_FILES_PER_BATCH
        )
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(source_path).select(*columns)

    def process(
        self, stream_df: DataFrame, commit: Callable[[DataFrame, BatchLog], None]
    ) -> BatchLog:
        """Write each batch of new or updated rows to the log exactly once using ``commit``, and return the log."""

        def commit_once(batch_df: DataFrame, batch_id: int) -> None:
            log = BatchLog(batch_df.sparkSession, self.root)
            expected_id = log.next_batch()
            if batch_id == expected_id:
                commit(batch_df, log)
            elif batch_id == expected_id - 1:
                # The job stopped after committing this batch. Spark still has to replay it to rebuild its state.
                batch_df.write.format("noop").mode("overwrite").save()
            else:
                raise RuntimeError(
                    f"The stream at {self.root} is at batch {batch_id}, but its tables at {expected_id}."
                )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_once)
        query = (
            writer.option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return BatchLog(self.spark, self.root)

    def into_table(
        self, stream_df: DataFrame, name: str, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Append a stream to a table, or upsert each batch's updated groups on ``keys`` if given; return the table."""
        table = Table.holding(name, stream_df, keys)
        return self.process(
            stream_df, lambda batch_df, log: log.commit({table: batch_df})
        ).read(table)

    def _cut_into_files(self, df: DataFrame, version: dict[str, int]) -> str:
        staging_dir = f"{self.root}/arrivals"
        metadata_path = f"{self.root}/arrivals.json"
        if files.read_metadata(self.spark, metadata_path) != version:
            if files.exists(self.spark, staging_dir):
                df = materialize(
                    df.exceptAll(
                        self.spark.read.schema(df.schema).parquet(staging_dir)
                    ),
                    "new_rows",
                )
            row_count = df.count()
            num_tasks = compute_partition_count(
                self.spark,
                row_count // self.batches,
                fewest_per_task=25_000,
                most_per_task=2_000_000,
            )
            rows_per_file = math.ceil(row_count / (self.batches * num_tasks))
            df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(
                staging_dir
            )
            files.write_note(self.spark, metadata_path, version)
        return staging_dir
