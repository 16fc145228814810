"""Backfill a new streaming job from existing warehouse tables."""

from pyspark.sql import DataFrame

from tallyseal.settings import ReportingPeriod
from tallyseal.sources.loads import split_into_monthly_loads
from tallyseal.sources.tables import TableProvider
from tallyseal.streaming.job import StreamJob


def backfill(
    job: StreamJob, history: TableProvider, input_dir: str, period: ReportingPeriod
) -> DataFrame:
    """Replay historical data into an empty input directory, one load month at a time, and return the job's result.

    The job stops after each load and resumes from its checkpoint for the next, as it does in scheduled runs.
    """
    for monthly_loads in zip(
        *(split_into_monthly_loads(history[feed], period) for feed in job.feeds),
        strict=True,
    ):
        for feed, df in zip(job.feeds, monthly_loads, strict=True):
            df.write.mode("append").parquet(f"{input_dir}/{feed}")
        job.start(input_dir).awaitTermination()
    return job.read()
