"""Utilities for running NumPy and Arrow code on executors over size-bounded chunks of text."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallyhouse
from tallyhouse.llm.tables import sanitise_text, with_struct_fields
from tallyhouse.session import new_work_folder

ColumnBatch = Mapping[str, Any]

# Maximum amount of text a task processes at once. A text over this limit gets its own chunk.
CHUNK_BYTES = 2**20

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors through the shared folder, once per application."""
    sc = spark.sparkContext
    package_dir = Path(tallyhouse.__file__).parent
    with _ship_lock:
        # If the package is not a directory, it was loaded from an archive that the launcher already distributed.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{new_work_folder(spark, 'library')}.zip"
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(
            hadoop_path
        )
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + limit, side="right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def with_text_fields(
    rows: DataFrame,
    text: str | Column,
    compute_fields: Callable[..., ColumnBatch],
    schema: str,
    /,
    **extra_cols: str | Column,
) -> DataFrame:
    """Add the ``schema`` columns by calling ``compute_fields`` on each text chunk, with ``extra_cols`` as kwargs."""
    build_batch = _make_batch_builder(rows.sparkSession, schema)

    @arrow_udf(schema)
    def compute_fields_udf(texts: pa.Array, **extra_arrays: pa.Array) -> pa.Array:
        results = (
            compute_fields(
                texts[chunk],
                **{name: extra_arrays[name][chunk] for name in extra_arrays},
            )
            for chunk in _chunk_texts(texts)
        )
        with _release_memory_on_exit():
            return pa.concat_arrays(
                [build_batch(result).to_struct_array() for result in results]
            )

    return with_struct_fields(
        rows, compute_fields_udf(sanitise_text(text), **extra_cols)
    )


def map_text_chunks(
    rows: DataFrame,
    text: str | Column,
    step: Callable[..., ColumnBatch],
    schema: str,
    /,
    **extra_cols: str | Column,
) -> DataFrame:
    """Flat-map ``step`` over text chunks, passing the texts and ``extra_cols`` (by keyword) as Arrow arrays."""

    def process_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            for chunk in _chunk_texts(batch["texts"]):
                yield step(
                    batch["texts"][chunk],
                    **{name: batch[name][chunk] for name in batch.schema.names[1:]},
                )

    return map_batches(
        rows.select(sanitise_text(text), *extra_cols.values()).toDF(
            "texts", *extra_cols
        ),
        process_chunks,
        schema,
    )


def map_batches(
    rows: DataFrame,
    step: Callable[[Iterable[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a ``step`` that yields mappings of column names to values."""
    build_batch = _make_batch_builder(rows.sparkSession, schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _release_memory_on_exit():
            yield from map(build_batch, step(batches))

    return rows.mapInArrow(map_partition, schema)


def make_grouped_map_args(
    spark: SparkSession, step: Callable[[pa.Table], ColumnBatch], schema: str
) -> tuple[Callable, str]:
    """Build the ``applyInArrow`` arguments for a ``step`` that takes a group and returns a ``ColumnBatch``."""
    build_batch, step = _make_batch_builder(spark, schema), partial(
        _run_on_groups, step
    )
    return lambda group: pa.table(build_batch(step(group))), schema


def make_cogrouped_map_args(
    spark: SparkSession, step: Callable[[pa.Table, pa.Table], ColumnBatch], schema: str
) -> tuple[Callable, str]:
    """Like ``make_grouped_map_args``, but for a ``step`` that takes both sides of a cogroup."""
    build_batch, step = _make_batch_builder(spark, schema), partial(
        _run_on_groups, step
    )
    return lambda left, right: pa.table(build_batch(step(left, right))), schema


def _run_on_groups(step: Callable[..., ColumnBatch], *groups: pa.Table) -> ColumnBatch:
    with _release_memory_on_exit():
        return step(*groups)


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Release unused memory from both pools, since a reused worker would otherwise retain each pool's peak usage."""
    yield
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _chunk_texts(texts: pa.Array) -> Iterator[slice]:
    return chunk_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def _make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[ColumnBatch], pa.RecordBatch]:
    ship_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(
        [columns[name] for name in arrow_schema.names], schema=arrow_schema
    )
