"""Helpers for running streaming jobs in tests."""

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tocsin.streaming.runner import Batch, StreamOptions


def make_catch_up_options(base_dir: Path, **options: object) -> StreamOptions:
    return StreamOptions(str(base_dir / "checkpoint"), until_caught_up=True, **options)


def crash_before_commit(job: Callable[[StreamOptions], object], base_dir: Path) -> None:
    """Run a job and fail it after it writes its next micro-batch, before the checkpoint commit."""

    def crash(batch: Batch) -> None:
        raise RuntimeError("planned crash")

    with pytest.raises(StreamingQueryException, match="planned crash"):
        job(make_catch_up_options(base_dir, after_batch=crash))
