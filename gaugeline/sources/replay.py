"""Replay historical rows in arrival order to simulate restarts and late data."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from gaugeline.functions.clock import is_before
from gaugeline.sources.folders import Folder


def deliver(df: DataFrame, input_dir: str) -> int:
    """Atomically add ``df`` to a stream's input folder and return the batch number.

    An empty DataFrame still writes a file, so the stream sees every input batch as one micro-batch.
    """
    folder = Folder(df.sparkSession, input_dir)
    staging_name = folder.new_draft()
    batch_no = len(folder.children()) + 1
    df.write.parquet(folder / staging_name)
    folder.commit(staging_name, f"delivery-{batch_no}")
    return batch_no


def deliveries(
    df: DataFrame, arrival_col: str, cutoffs: Sequence[int], input_dir: str
) -> Iterator[int]:
    """Split ``df`` by ``arrival_col`` at each cutoff (epoch seconds) and write one input batch per iteration."""
    for start, end in pairwise([None, *cutoffs, None]):
        remaining_df = (
            df if start is None else df.filter(~is_before(arrival_col, start))
        )
        yield deliver(
            (
                remaining_df
                if end is None
                else remaining_df.filter(is_before(arrival_col, end))
            ),
            input_dir,
        )
