"""Replay existing source tables through a streaming job as a series of incremental deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, percentile, to_date, unix_date, when

from tallyloom.sources.files import Folder
from tallyloom.sources.raw import read_source
from tallyloom.sources.scratch import create_scratch_folder, scratch_scope
from tallyloom.streaming.job import StreamJob

DELIVERIES = 3


def assign_delivery_number(df: DataFrame, num_deliveries: int) -> Column:
    """Assign rows to roughly equal deliveries by load date if its quantiles are distinct, else by file row index."""
    if "loaded_at" in df.columns:
        day = unix_date(to_date("loaded_at"))
        quantiles = [part / num_deliveries for part in range(1, num_deliveries + 1)]
        (cutoffs,) = (
            df.groupBy(day.alias("day"))
            .count()
            .agg(percentile("day", quantiles, col("count")))
            .first()
        )
        if len(set(cutoffs or ())) == num_deliveries:
            return sum(when(day > cutoff, 1).otherwise(0) for cutoff in cutoffs)
    row_index = col("_metadata.row_index")
    (max_row_index,) = df.agg(F.max(row_index)).first()
    return floor(row_index * num_deliveries / ((max_row_index or 0) + 1))


def replay(job: StreamJob, sources: str, num_deliveries: int = DELIVERIES) -> DataFrame:
    """Replay all input rows through the job unchanged and return its final table.

    The job stops after each delivery and resumes from its checkpoint for the next, simulating scheduled runs.
    """
    spark = job.warehouse.spark
    with scratch_scope():
        folder = Folder(spark, create_scratch_folder(spark, "replay"))
        for name in job.inputs:
            df = read_source(spark, sources, name)
            df.withColumn(
                "part", assign_delivery_number(df, num_deliveries)
            ).write.partitionBy("part").parquet(folder / name)
            folder.make_folder(f"landing/{name}.parquet")
        for part in range(num_deliveries):
            for name in job.inputs:
                if folder.exists(f"{name}/part={part}"):
                    folder.move(f"{name}/part={part}", f"landing/{name}.parquet/{part}")
            job.catch_up(folder / "landing")
    return job.result()
