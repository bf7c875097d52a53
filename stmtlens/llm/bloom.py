"""Blocked Bloom filters: a small summary of a large set of hashes that every task can hold.

All bits of a hash lie in one 64-bit block, so a look-up touches memory once. A filter has 32
bits for each hash until it reaches its size limit; beyond that it lets more through that isn't
in the set, but never turns away what is. What passes must be joined with the set itself.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of all filters that are built and broadcast together, at most.
MOST = 64 << 20
_BITS = range(0, 30, 6)


def blocked_filters(keys: DataFrame, most: int = MOST) -> dict[int, np.ndarray]:
    """A filter for each shard of the keys (shard int, hash long), by shard; there should be few shards.

    The blocks are filled on the executors; only they, `most` bytes in all, come to the driver.
    """
    wanted = {r["shard"]: r["n"] for r in keys.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    size = {shard: 1 << max(0, (n - 1) // 2).bit_length() for shard, n in wanted.items()}
    while sum(size.values()) * 8 > most and max(size.values()) > 1:
        size = {shard: max(1, n // 2) for shard, n in size.items()}
    if not size:
        return {}
    blocks = F.create_map(*[F.lit(x) for item in size.items() for x in item])[F.col("shard")]
    one = F.lit(1).cast("long")
    mask = F.lit(0).cast("long")
    for bit in _BITS:
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, F.shiftright("hash", bit).bitwiseAND(63).cast("int")))
    placed = keys.select("shard", F.shiftrightunsigned("hash", 33).bitwiseAND(blocks - 1).alias("block"), mask.alias("mask"))
    found = placed.groupBy("shard", "block").agg(F.bit_or("mask").alias("mask")).toArrow()
    shard, block, mask = (found.column(c).to_numpy() for c in ("shard", "block", "mask"))
    filters = {x: np.zeros(n, np.uint64) for x, n in size.items()}
    for x, blocks_of in filters.items():
        of = shard == x
        blocks_of[block[of]] = mask[of].view(np.uint64)
    return filters


def may_contain(blocks: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the set; false means that it is not."""
    if blocks is None:
        return np.zeros(len(hashes), bool)
    found = blocks[(hashes >> np.uint64(33)) & np.uint64(len(blocks) - 1)]
    mask = np.zeros(len(hashes), np.uint64)
    for bit in _BITS:
        mask |= np.uint64(1) << ((hashes >> np.uint64(bit)) & np.uint64(63))
    return found & mask == mask
