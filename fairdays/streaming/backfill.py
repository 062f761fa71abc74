"""Backfill a streaming job from data that has already landed."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fairdays.streaming.base import StreamJob


def backfill(
    job: StreamJob, source_df: DataFrame, inbox: str, num_chunks: int = 3
) -> None:
    """Copy ``source_df`` into the job's ``inbox`` directory, one run date range at a time.

    The job processes each chunk and stops, then resumes from its checkpoint for the next one.
    """
    for chunk_df in split_by_run_date(source_df, num_chunks):
        chunk_df.write.mode("append").parquet(inbox)
        job.start(job.watch(inbox)).awaitTermination()


def split_by_run_date(df: DataFrame, num_chunks: int) -> list[DataFrame]:
    """Split ``df`` into at most ``num_chunks`` run date ranges of equal length.

    Archive rows (null ``run_date``) go into the first chunk.
    """
    run_date = col("run_date")
    min_date, max_date = df.agg(F.min(run_date), F.max(run_date)).first()
    if min_date == max_date or num_chunks < 2:
        return [df]
    end_dates = sorted(
        {
            min_date + (max_date - min_date) * i // num_chunks
            for i in range(1, num_chunks + 1)
        }
    )
    range_filters = (
        (run_date > start) & (run_date <= end) for start, end in pairwise(end_dates)
    )
    return [
        df.filter(predicate)
        for predicate in (
            run_date.isNull() | (run_date <= end_dates[0]),
            *range_filters,
        )
    ]
