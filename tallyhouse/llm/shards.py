"""Store large models as sharded DataFrames and route messages to their shards.

As with the blocks in MLlib's ALS, all records from one task to one shard are packed into a single row (a packet).
Spark then shuffles and sorts thousands of rows instead of millions.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import pack_binaries, unpack_binaries, runs, to_byte_buffer
from tallyhouse.llm.batches import Batches, Columns, map_groups
from tallyhouse.operators.joins import union_by_name

PACKETS_SCHEMA = "shard long, sender long, records binary"

# Maps an array of 64-bit keys to one record per key.
LookupFn = Callable[[np.ndarray], np.ndarray]


def serialize_arrays(shard: int | None = None, **arrays: np.ndarray) -> Columns:
    """Serialize shard state as one row with a binary column per array, downcasting counts and indices."""
    row = {"shard": [shard]}
    for name, values in arrays.items():
        buffer = io.BytesIO()
        np.save(
            buffer, _downcast_counts(values) if values.dtype.kind == "i" else values
        )
        row[name] = [buffer.getvalue()]
    return row


def deserialize_arrays(
    state: pa.Table | pa.RecordBatch, *names: str
) -> list[np.ndarray]:
    """Load the arrays written by `serialize_arrays`, in `names` order and then row order."""
    arrays = (
        np.load(io.BytesIO(value))
        for name in names
        for value in state[name].drop_null().to_pylist()
    )
    return [
        values.astype(np.int64) if values.dtype.kind == "i" else values
        for values in arrays
    ]


def as_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array with the length of the first given field. Omitted fields default to zero."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def build_packets(records: np.ndarray, shard: np.ndarray, sender: int = 0) -> Columns:
    """Pack `records` into one `PACKETS_SCHEMA` row per destination `shard`, preserving order within each shard."""
    order = _argsort_by_shard(shard)
    starts, _ = runs(shard[order])
    packed = pack_binaries(records.take(order), np.append(starts, len(records)))
    return {
        "shard": shard[order[starts]],
        "sender": np.full(len(starts), sender),
        "records": packed,
    }


def restore_request_order(responses: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Reorder responses, which arrive in shard order, to match the records passed to `build_packets` with `shard`."""
    reordered = np.empty_like(responses)
    reordered.put(_argsort_by_shard(shard), responses)
    return reordered


def union_bucketed(buckets: int, *dfs: DataFrame) -> DataFrame:
    """Union DataFrames into `buckets` partitions by `shard`, without shuffling inputs already bucketed that way.

    Spark skips a repartition if its input already has the required partitioning, as a union of such inputs does.
    """
    return union_by_name(*(df.repartition(buckets, "shard") for df in dfs)).repartition(
        buckets, "shard"
    )


def cogroup_shards(
    state: DataFrame,
    messages: DataFrame,
    handler: Callable[[int, pa.Table, Batches], Iterable[Columns]],
    schema: str,
    shards: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Call `handler(shard, shard_state, shard_messages)` for each `shard` in either DataFrame.

    This cogroup holds only `state` in memory. Messages are streamed in `sender` order, and `state` must not have a
    `sender` column. If `shards` is set to the shard count, each zero-based shard gets its own task. Use this for a few
    expensive shards, where hash partitioning would cause skew. If `buckets` is set instead to the bucket count that
    `state` was materialized with, each bucket gets a task and only the messages are shuffled.
    """

    def process_shard(shard: int, batches: Batches) -> Iterable[Columns]:
        state_batches = []
        for batch in batches:
            n_state_rows = batch["sender"].null_count
            state_batches.append(batch[:n_state_rows])
            if n_state_rows < len(batch):
                batches = chain([batch[n_state_rows:]], batches)
                break
        return handler(
            shard, pa.Table.from_batches(state_batches), _check_sender_order(batches)
        )

    if shards:
        combined = union_by_name(state, messages)
        combined = combined.withColumn(
            "shard", combined["shard"].cast("int")
        ).repartitionById(shards, "shard")
    elif buckets:
        combined = union_bucketed(buckets, state, messages)
    else:
        combined = union_by_name(state, messages).repartition("shard")
    return map_groups(
        combined.sortWithinPartitions("shard", "sender"), "shard", process_shard, schema
    )


def look_up(
    table: DataFrame,
    requests: DataFrame,
    build_lookup: Callable[[int, pa.Table], LookupFn],
    buckets: int,
) -> DataFrame:
    """Look up packets of keys in the shards of a bucketed `table` and return response packets to their senders."""

    def handle_requests(
        shard: int, state: pa.Table, request_batches: Batches
    ) -> Iterator[Columns]:
        lookup_fn = build_lookup(shard, state)
        for batch in request_batches:
            keys, offsets = to_byte_buffer(batch["records"])
            records = pack_binaries(lookup_fn(keys.view(np.uint64)), offsets // 8)
            yield {
                "shard": batch["sender"],
                "sender": batch["shard"],
                "records": records,
            }

    return cogroup_shards(
        table, requests, handle_requests, PACKETS_SCHEMA, buckets=buckets
    )


def dictionary(keys: np.ndarray, values: np.ndarray) -> LookupFn:
    """Build a lookup function from unique `keys` to `values`. Missing keys return a zero-filled record."""
    index, values = pd.Index(keys), np.append(values, np.zeros(1, values.dtype))
    return lambda query_keys: values.take(index.get_indexer(query_keys))


def sum_by_key(
    messages: Batches, dtype: np.dtype, key_fn: LookupFn, *sum_fields: str
) -> dict[str, np.ndarray]:
    """Aggregate to one record per key, summing `sum_fields`. Only the result columns and one batch stay in memory."""
    totals = {
        name: np.empty(0, np.int64 if name in sum_fields else dtype[name])
        for name in dtype.names
    }
    keys = np.empty(0, np.uint64)
    for batch in messages:
        records = unpack_binaries(batch["records"], dtype)
        keys = np.append(keys, key_fn(records))
        order = np.argsort(keys)
        starts, _ = runs(keys[order])
        keys = keys[order[starts]]
        for name, acc in totals.items():
            values = np.append(acc, records[name])
            totals[name] = (
                np.add.reduceat(values[order], starts)
                if name in sum_fields
                else values[order[starts]]
            )
    return totals


def iter_single_rows(batches: Batches) -> Batches:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(-1 - counts.max(initial=0)))


def _argsort_by_shard(shard: np.ndarray) -> np.ndarray:
    # Downcast first because NumPy uses radix sort for narrow integer types.
    return np.argsort(_downcast_counts(shard), kind="stable")


def _check_sender_order(messages: Batches) -> Batches:
    """Validate `sender` order. Spark preserves it when grouping, but responses would be mismatched if that changed."""
    last_sender = 0
    for batch in messages:
        senders = np.append(last_sender, batch["sender"].fill_null(-1))
        if (np.diff(senders) < 0).any():
            raise RuntimeError("Messages reached their shard out of order.")
        last_sender = senders[-1]
        yield batch
