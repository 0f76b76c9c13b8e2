"""Columns computed in Python from a table's text, with every other column passed through untouched."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string


# Rows worked on at once: an Arrow batch may hold far more text than its results should add to.
ROWS_AT_ONCE = 1000


def with_computed(df: DataFrame, inputs: Sequence[str], schema: str, start: Callable[[], Callable[..., tuple]], keep_inputs: bool = True) -> DataFrame:
    """``df`` with the columns of ``schema`` computed from the columns ``inputs``.

    ``start`` runs once per task and returns the function that is called per
    Arrow batch with one list per input and gives one list per new column. A
    column of ``df`` that has the name of a new one is replaced; the inputs are
    left out of the result unless ``keep_inputs``.
    """
    new: StructType = _parse_datatype_string(schema)
    kept = [c for c in df.columns if c not in new.names and (keep_inputs or c not in inputs)]
    wanted = to_arrow_schema(new)
    # Inputs come first under names of their own, so that a replaced column can still be one.
    read = df.select(*[df[c].alias(f"_in_{i}") for i, c in enumerate(inputs)], *[df[c] for c in kept])
    out = StructType([df.schema[c] for c in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            values = compute(*[batch.column(i).to_pylist() for i in range(len(inputs))])
            made = [pa.array(v, type=f.type) for v, f in zip(values, wanted)]
            yield pa.RecordBatch.from_arrays(batch.columns[len(inputs):] + made, names=out.names)
        # Python processes outlive their tasks: what a task no longer needs goes back to the machine.
        pa.default_memory_pool().release_unused()

    return read.mapInArrow(run, out)
