"""Locations and the run loop shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimlens.sources.lake import Lake


@dataclass(frozen=True)
class StreamLocation:
    """Output folder and checkpoint folder of one streaming job over one input."""

    table: str
    checkpoint: str


def locate(spark: SparkSession, source_dir: str, name: str, lake: Lake | None = None) -> StreamLocation:
    """Stable locations: the same input and job name always resume the same checkpoint.

    The checkpoint sits beside the job's output in the lake, so the two share
    one lifecycle: removing a lake never leaves a checkpoint that would skip
    input whose results are gone.
    """
    lake = lake or Lake.for_source(spark, source_dir)
    return StreamLocation(lake.path("stream", name), lake.path("stream", f"_checkpoints/{name}"))


def run_until_caught_up(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
                        output_mode: str = "append", query_name: str | None = None) -> StreamingQuery:
    """Process everything available now through ``on_batch``, then stop.

    The same function serves a continuously triggered deployment; the
    available-now trigger lets a scheduled job drain the backlog and exit.
    """
    writer = (stream.writeStream.foreachBatch(on_batch).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    return query
