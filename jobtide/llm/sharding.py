"""Document sharding with consistent hashing (Eisenbud et al., "Maglev", 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim
their next free slot in round-robin order. This distributes slots evenly and keeps most assignments
stable when a shard is added or removed.
"""

from collections.abc import Sequence
from hashlib import blake2b
from itertools import cycle, islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnull, lit, pmod, when, xxhash64

from jobtide.llm.frames import pack_columns, unpack_columns, to_utf8

TABLE_SLOTS = 65_537
# These two limits cap the size of the broadcast lookup table.
MAX_TABLE_SLOTS = 1 << 21
MAX_NAME_BYTES = 64


def shard_names(count: int) -> list[str]:
    """Return default names for `count` shards. Increasing `count` preserves existing names."""
    return [f"shard-{index:05d}" for index in range(count)]


def build_lookup_table(shards: Sequence[str], n_slots: int = TABLE_SLOTS) -> list[str]:
    """Build the slot-to-shard lookup table, independent of the order of `shards`.

    Slot counts per shard differ by at most one. Use roughly 100 or more slots per shard to minimize
    reassignment among the other shards when one is added or removed.
    """
    names = sorted(set(shards))
    if not 0 < len(names) <= n_slots <= MAX_TABLE_SLOTS or not _is_prime(n_slots):
        raise ValueError(
            f"Need a shard, and a prime from their number to {MAX_TABLE_SLOTS} slots"
        )
    if any(len(name.encode()) > MAX_NAME_BYTES for name in names):
        raise ValueError(f"The name of a shard may have {MAX_NAME_BYTES} bytes")
    next_slot = {name: _hash(name, b"offset") % n_slots for name in names}
    # The table size is prime, so any stride visits every slot.
    strides = {name: _hash(name, b"stride") % (n_slots - 1) + 1 for name in names}
    table = [None] * n_slots
    for name in islice(cycle(names), n_slots):
        while table[next_slot[name]] is not None:
            next_slot[name] = (next_slot[name] + strides[name]) % n_slots
        table[next_slot[name]] = name
    return table


def assign_shards(
    docs: DataFrame, shards: Sequence[str], n_slots: int = TABLE_SLOTS
) -> DataFrame:
    """Add each document's `slot` and `shard`, without a shuffle.

    The slot is a hash of the id, so duplicate texts and large sources do not cause skew, and rows
    with the same id are co-located. Rows with a null id are hashed by their full text, treating
    null text as empty. Duplicate rows are preserved, as are all columns except an existing `slot`
    or `shard`. Empty input produces empty output.
    """
    lookup_table = pa.table(
        {"slot": range(n_slots), "shard": build_lookup_table(shards, n_slots)}
    )
    shard_key = xxhash64(
        col("doc_id").cast("long"), when(isnull("doc_id"), to_utf8("text"))
    )
    sharded_docs = pack_columns(docs, pmod(shard_key, lit(n_slots)).alias("slot")).join(
        broadcast(docs.sparkSession.createDataFrame(lookup_table)), "slot", "left"
    )
    return unpack_columns(sharded_docs, docs, slot=col("slot"), shard=col("shard"))


def write_shards(
    docs: DataFrame, path: str, shards: Sequence[str], n_slots: int = TABLE_SLOTS
) -> DataFrame:
    """Write a new Parquet table partitioned by `shard` and read it back.

    Large shards are written by multiple tasks. Empty shards get no partition directory.
    """
    sharded_docs = assign_shards(docs, shards, n_slots)
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)


def _hash(name: str, personalization: bytes) -> int:
    return int.from_bytes(
        blake2b(name.encode(), digest_size=8, person=personalization).digest()
    )


def _is_prime(number: int) -> bool:
    return number > 1 and all(number % factor for factor in range(2, isqrt(number) + 1))
