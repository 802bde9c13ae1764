"""Run user-defined mappers and reducers on Arrow batches, or register a mapper as a SQL table function."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RECORDS_PER_BATCH = 8192
RESULTS_PER_BATCH = 128

Mapper = Callable[[dict], Iterable[tuple]]


def flat_map(rows: DataFrame, mapper: Mapper, schema: str) -> DataFrame:
    """Apply `mapper` to each row. The mapper takes a dict and yields zero or more tuples matching `schema`."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for row in batch.to_pylist()
            for record in mapper(row)
        )
        return _to_record_batches(records, arrow_schema, RECORDS_PER_BATCH)

    return rows.mapInArrow(map_batches, output_schema)


def register_mapper(
    spark: SparkSession, name: str, mapper: Mapper, schema: str
) -> None:
    """Register a `flat_map` mapper as a session UDTF whose only argument is the input row as a struct:

        SELECT lines.file_name, mapped.* FROM lines, LATERAL name(struct(line_id, raw_line)) AS mapped

    A null struct produces no records. Use LEFT JOIN LATERAL to keep input rows that produce none.
    """

    class TableFunction:
        def eval(self, row: Row | None) -> Iterator[tuple]:
            if row is not None:
                yield from mapper(row.asDict(recursive=True))

    spark.udtf.register(name, F.udtf(TableFunction, returnType=schema))


@dataclass(frozen=True)
class Reducer:
    """A user-defined aggregation over the rows of one key.

    `start()` creates an empty state, `step(state, batch)` updates it with an Arrow batch of the key's rows, and
    `finish(state)` returns the result as a tuple. The optional `merge(state, state)` combines two partial states.
    """

    start: Callable[[], Any]
    step: Callable[[Any, pa.RecordBatch], Any]
    finish: Callable[[Any], tuple]
    merge: Callable[[Any, Any], Any] | None = None


def reduce_by_key(
    rows: DataFrame, keys: Sequence[str], reducer: Reducer, schema: str
) -> DataFrame:
    """Return one row per key: the key columns followed by the reducer's result, which must match `schema`.

    With `merge`, each task pre-aggregates its rows and only partial states are shuffled, so groups can be any
    size. Without it, all batches for a key stream through one task, which suits groups of bounded size.
    """
    if reducer.merge is None:
        return _reduce_partitions(rows.repartition(*keys), keys, reducer, schema)

    def merge_states(state: Any, batch: pa.RecordBatch) -> Any:
        return reduce(
            reducer.merge, map(pickle.loads, batch["_state"].to_pylist()), state
        )

    partial_reducer = Reducer(
        reducer.start, reducer.step, lambda state: (cloudpickle.dumps(state),)
    )
    partial_states = _reduce_partitions(rows, keys, partial_reducer, "_state binary")
    return reduce_by_key(
        partial_states,
        keys,
        Reducer(reducer.start, merge_states, reducer.finish),
        schema,
    )


def _reduce_partitions(
    rows: DataFrame, keys: Sequence[str], reducer: Reducer, schema: str
) -> DataFrame:
    output_schema = StructType(
        [*rows.select(*keys).schema, *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def reduce_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        # Compare keys by repr so that NaN equals NaN, as it does in Spark.
        for _, group in groupby(
            _split_batches_by_key(batches, keys),
            key=lambda keyed_batch: repr(keyed_batch[0]),
        ):
            state = reducer.start()
            for key, batch in group:
                state = reducer.step(state, batch)
            yield *key, *reducer.finish(state)

    return rows.sortWithinPartitions(*keys).mapInArrow(
        lambda batches: _to_record_batches(
            reduce_groups(batches), arrow_schema, RESULTS_PER_BATCH
        ),
        output_schema,
    )


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split key-sorted batches at key boundaries, yielding `(key, batch)` pairs."""
    for batch in batches:
        ends = sorted(
            {
                end
                for key in keys
                for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
            }
        )
        for start, end in zip([0, *ends], ends):
            yield tuple(batch[key][start].as_py() for key in keys), batch.slice(
                start, end - start
            )


def _to_record_batches(
    records: Iterator[tuple], schema: pa.Schema, batch_size: int
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(records, batch_size)):
        columns = zip(zip(*chunk, strict=True), schema.types, strict=True)
        yield pa.record_batch(
            [pa.array(values, data_type) for values, data_type in columns],
            schema=schema,
        )
