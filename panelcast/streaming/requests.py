"""A stream of forecast requests, each answered exactly once.

Answers and the ids of requests seen are appended per batch into
``batch=<id>`` folders that a replayed batch overwrites; a request id already
seen in an earlier batch is skipped, so re-sent requests are answered once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.operators import forecast as FC
from panelcast.sources.stored import path_exists
from panelcast.sources.tables import FORECAST_REQUESTS


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    # declared, since a stopped first write leaves a folder without any table
    df = spark.read.schema("request_id long, batch long").parquet(path)
    return df.filter(F.col("batch") < batch_id).drop("batch")


def start_request_answers(spark: SparkSession, landing_dir: str, answers_dir: str,
                          checkpoint_dir: str, districts: DataFrame, scorers: DataFrame,
                          state: DataFrame, files_per_batch: int | None = None,
                          once: bool = True) -> StreamingQuery:
    """Answer requests landing in ``landing_dir``; answers go to
    ``answers_dir/answers`` and the ids seen to ``answers_dir/seen``."""
    reader = spark.readStream.schema(FORECAST_REQUESTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)

    def handler(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        seen_path = f"{answers_dir}/seen"
        fresh = batch.dropDuplicates(["request_id"])
        seen = _earlier(spark_, seen_path, batch_id)
        if seen is not None:
            fresh = fresh.join(seen, "request_id", "left_anti")
        fresh = fresh.persist()
        resolved = FC.resolve_requests(fresh, districts, scorers, state)
        answers = FC.answer_requests(resolved, state, scorers)
        answers.write.mode("overwrite").parquet(f"{answers_dir}/answers/batch={batch_id}")
        (fresh.select("request_id").write.mode("overwrite")
         .parquet(f"{seen_path}/batch={batch_id}"))
        fresh.unpersist()

    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def stored_answers(spark: SparkSession, answers_dir: str) -> DataFrame | None:
    path = f"{answers_dir}/answers"
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).drop("batch")
