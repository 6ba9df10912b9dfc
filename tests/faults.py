"""Fault injection for failing a job at a specific write."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def crash_while_writing(table: str, after: int = 0) -> Iterator[None]:
    """Inject and expect a failure in a write to ``table``, leaving the data files without a ``_SUCCESS`` marker."""
    original_write = DataFrameWriter.parquet
    written_paths = []

    def write_and_crash(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        if Path(path).parent.name == table:
            written_paths.append(path)
            if len(written_paths) > after:
                Path(path, "_SUCCESS").unlink()
                raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_and_crash)
        yield
