"""Low-level file I/O for tasks, on storage shared by all executors."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem


def read_range(path: str, offset: int, length: int) -> bytes:
    """Read ``length`` bytes from a file, starting at ``offset``."""
    file_system, file_path = _resolve_filesystem(path)
    with file_system.open_input_file(file_path) as file:
        return file.read_at(length, offset)


def iter_parquet_rows(uris: Iterable[str]) -> Iterator[pa.RecordBatch]:
    """Yield single-row batches from the Parquet files listed by a table's ``inputFiles``."""
    for file_system, file_path in map(FileSystem.from_uri, uris):
        with pq.ParquetFile(
            file_path, filesystem=file_system, pre_buffer=False
        ) as file:
            yield from file.iter_batches(1, use_threads=False)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that a task can safely run more than once."""
    file_system, file_path = _resolve_filesystem(path)
    parent_dir = file_path.rpartition("/")[0]
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_draft-{uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        yield stream
    file_system.move(temp_path, file_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe="/:@"))
