"""Retraining driven by a stream of commits.

The batch log is read as a stream of files. A commit row is written after all
rows of its increment, so each micro-batch trains on whole increments, however
their files arrived. The cycle runs once per batch_id, and the stream's checkpoint
records which commits were handled: a restart neither skips nor retrains one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabcast.config import MODEL_NAME
from cabcast.operators.batches import committed_batches
from cabcast.plans import lifecycle


def retrain_on_commits(spark: SparkSession, tables_dir: str, commits: DataFrame, checkpoint: str,
                       model_name: str = MODEL_NAME, available_now: bool = True,
                       feature_root: str | None = None) -> StreamingQuery:
    """Start a stream that trains and evaluates a fresh model for each newly committed increment.

    `commits` is a streaming DataFrame of batch log rows; the increments'
    features are read from `feature_root`, where preparation stores them.
    """
    def per_micro_batch(rows: DataFrame, epoch_id: int) -> None:
        for batch in committed_batches(rows).select("batch_id", "lo", "hi").orderBy("batch_id").collect():
            lifecycle.run_cycle(spark, tables_dir, *batch, model_name, feature_root)

    writer = commits.writeStream.foreachBatch(per_micro_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 minutes")
    return writer.start()
