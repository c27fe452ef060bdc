"""Applying a function to whole texts in slices of bounded size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Texts are handled in slices of about this many bytes, which bounds the memory
# of one task; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20
# For functions that keep many numbers for each byte: with a quarter of a megabyte of
# text their arrays take tens of megabytes, and they are quicker than on large slices.
SMALL_SLICE_BYTES = 1 << 18
# Rows that go back to Spark at once.
SENT_ROWS = 1 << 16


def text_slices(
    batches: Iterator[pa.RecordBatch], text: str = "text", slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Record batches cut into slices of bounded text size, with the UTF-8 texts (null: empty)."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0)).astype(np.int64)
        reach = np.cumsum(sizes)
        at = 0
        while at < batch.num_rows:
            done = reach[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(reach, done + slice_bytes, side="right")))
            part = batch.slice(at, end - at)
            texts = part.column(text).cast(pa.binary()).to_pylist()
            yield part, [t or b"" for t in texts]
            at = end


def map_texts(
    docs: DataFrame,
    make: Callable[[], Callable[[pa.RecordBatch, list[bytes]], dict]],
    fields: str,
    keep: tuple[str, ...] = ("doc_id",),
    text: str = "text",
    read: tuple[str, ...] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Columns ``keep`` of ``docs`` and the columns named in the DDL text
    ``fields``, which a function computes from slices of whole texts.

    ``make`` runs once in each task and returns that function; the function
    gets a record batch with its texts and returns a column name -> values
    mapping.  It may return another number of rows than it got, and then gives
    the ``keep`` columns itself.  Columns ``read`` are in the batch only."""
    source = docs.select(*dict.fromkeys([*keep, *read, text]))
    schema = T.StructType([source.schema[c] for c in keep] + T.StructType.fromDDL(fields).fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for part, texts in text_slices(batches, text, slice_bytes):
            found = {**{c: part.column(c) for c in keep}, **function(part, texts)}
            columns = [
                found[f.name].cast(f.type) if isinstance(found[f.name], pa.Array) else pa.array(found[f.name], f.type)
                for f in arrow
            ]
            made = pa.RecordBatch.from_arrays(columns, schema=arrow)
            for at in range(0, made.num_rows, SENT_ROWS):
                yield made.slice(at, SENT_ROWS)

    return source.mapInArrow(run, schema)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``docs`` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
