"""Run a custom processor on a stream with the same watermark semantics as on a static table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tideline.operators.processors import Processor
from tideline.operators.watermarks import WatermarkPolicy
from tideline.plans.run import ProcessorRun
from tideline.streaming.lossless import get_checkpoint_path
from tideline.streaming.start import start_foreach_batch


def start_processor(
    stream: DataFrame,
    keys: Sequence[str],
    processor: Processor,
    watermark: WatermarkPolicy,
    folder: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Start ``processor`` on a stream in ``seq`` order, or resume it from the state in ``folder``.

    Use a ``ProcessorRun`` on the same folder to read the results and flush after the last input.
    No event time acts as a sentinel; only an explicit flush ends the input.
    """
    run = ProcessorRun(stream.sparkSession, keys, processor, watermark, folder)
    return start_foreach_batch(
        stream, run.process, get_checkpoint_path(folder), available_now
    )
