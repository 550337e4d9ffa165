"""Tool-call responses for events arriving as a stream.

Redelivered copies are removed by a stateful ``dropDuplicates`` on the event id (the state lives in
the checkpoint, so a copy arriving batches later is still recognised).  Each micro-batch is then
answered with the batch job's ``respond`` against static lookup tables and written to its own
``batch_id=N`` folder with overwrite, so replaying a batch after a failure rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillage.operators import enrich
from tillage.plans.tool_calls import RESPONSE_COLUMNS, respond


def start_enrichment_stream(spark: SparkSession, events_dir: str, schema, cache: DataFrame, observations: DataFrame,
                            out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1,
                            available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet event files in ``events_dir``; responses go to ``out_dir``."""
    events = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(events_dir).dropDuplicates(["event_id"]))

    def answer(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the answer reads it once per route
        responses = respond(enrich.with_params(batch), cache, observations).select(*RESPONSE_COLUMNS)
        responses.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        batch.unpersist()

    writer = events.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_responses(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select(*RESPONSE_COLUMNS)
