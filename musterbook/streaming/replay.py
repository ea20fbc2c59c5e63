"""Backfill a streaming job by replaying stored tables in chunks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx

from musterbook.streaming.job import StreamingJob, read_parquet_stream

DEFAULT_NUM_DELIVERIES = 3


@dataclass(frozen=True)
class Backlog:
    """A stored table and the column that defines the arrival order of its rows."""

    rows: DataFrame
    arrival: str = "src_ord"

    def split(self, num_chunks: int) -> list[DataFrame]:
        """Split the rows into ``num_chunks`` consecutive chunks of roughly equal size."""
        if num_chunks == 1:
            return [self.rows]
        quantiles = [index / num_chunks for index in range(1, num_chunks)]
        bounds = self.rows.agg(
            percentile_approx(self.arrival, quantiles, 1000)
        ).first()[0]
        bounds = bounds or [0] * len(quantiles)
        lower_filters = ["true", *(f"{self.arrival} > {bound}" for bound in bounds)]
        upper_filters = [*(f"{self.arrival} <= {bound}" for bound in bounds), "true"]
        return [
            self.rows.filter(f"{low} AND {high}")
            for low, high in zip(lower_filters, upper_filters)
        ]


def replay(
    job: StreamingJob, *backlogs: Backlog, deliveries: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Replay the backlogs through a new job in ``deliveries`` chunks, and return its result.

    After each chunk is written, the job resumes from its checkpoint, processes the new data and
    stops, as it would when run on a schedule.
    """
    spark = backlogs[0].rows.sparkSession
    landing_paths = [f"{job.folder}/landing-{index}" for index in range(len(backlogs))]
    for chunk_index, chunks in enumerate(
        zip(*(backlog.split(deliveries) for backlog in backlogs))
    ):
        for chunk, path in zip(chunks, landing_paths):
            chunk.write.parquet(path, mode="append" if chunk_index else "errorifexists")
        job.catch_up(
            *(
                read_parquet_stream(spark, path, chunk.schema)
                for chunk, path in zip(chunks, landing_paths)
            )
        )
    return job.result()
