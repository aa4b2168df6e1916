"""Stopping a job in the middle, as the loss of its application would."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def stopped_while_writing(
    path_ending: str, *, committed: bool = False
) -> Iterator[None]:
    """Expect the block to fail in the write to a path, just before or just after its commit."""
    write = DataFrameWriter.parquet

    def write_and_stop(writer: DataFrameWriter, path: str) -> None:
        write(writer, path)
        if path.endswith(path_ending):
            if not committed:
                Path(path, "_SUCCESS").unlink()
            raise RuntimeError("stopped for the test")

    with (
        patch.object(DataFrameWriter, "parquet", write_and_stop),
        pytest.raises(Exception, match="stopped for the test"),
    ):
        yield
