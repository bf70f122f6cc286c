"""Resharding with the fewest bytes moved, as a minimum-cost flow from old to new shards.

The old shards of a table are its files, or its ``shard=<n>`` folders if a resharding
wrote it. Each old shard sends its bytes to new shards, whose capacities are given; a byte
that stays on the shard of the same number costs nothing, any other costs one. The flow
says how much goes where. It is filled with blocks, runs of neighbouring rows of a file,
and shards that neither give nor take a block keep their files as they are.

A row belongs to a block by its file and its place in the file, so no shuffle is needed
and no key can be too frequent. The driver holds one line per block, at most ``MAX_BLOCKS``
and one more per file.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.plans.storage import new_work_dir

MAX_BLOCKS = 16_384
PLAN_SCHEMA = "file string, block long, shard int, first_slot long"


def min_cost_flow(supply: list[int], capacity: list[int], cost) -> np.ndarray:
    """Amounts [old, new] that carry all supply at the least total cost.

    Shortest augmenting paths over the residual network with node potentials, so every
    search runs on non-negative costs. Total supply must not exceed total capacity.
    """
    old, new = len(supply), len(capacity)
    cost = np.asarray(cost, np.int64).reshape(old, new)
    flow = np.zeros((old, new), np.int64)
    left, room = np.array(supply, np.int64), np.array(capacity, np.int64)
    potential = np.zeros(old + new, np.int64)
    if left.sum() > room.sum():
        raise ValueError("the new shards have too little room")
    for source in range(old):
        while left[source] > 0:
            distance = np.full(old + new, np.iinfo(np.int64).max // 2)
            before = np.full(old + new, -1)
            done = np.zeros(old + new, bool)
            distance[source] = 0
            heap = [(0, source)]
            while heap:
                d, node = heapq.heappop(heap)
                if done[node]:
                    continue
                done[node] = True
                if node < old:
                    reach, length = np.arange(old, old + new), cost[node]
                else:
                    reach = np.flatnonzero(flow[:, node - old] > 0)
                    length = -cost[reach, node - old]
                through = d + length + potential[node] - potential[reach]
                nearer = through < distance[reach]
                distance[reach[nearer]] = through[nearer]
                before[reach[nearer]] = node
                for n, t in zip(reach[nearer].tolist(), through[nearer].tolist()):
                    heapq.heappush(heap, (t, n))
            potential += np.where(done, distance, distance[done].max())
            ends = old + np.flatnonzero(room > 0)
            end = int(ends[np.argmin(potential[ends] - potential[source])])
            path, node = [], end
            while node != source:
                path.append((int(before[node]), node))
                node = int(before[node])
            amount = min(left[source], room[end - old],
                         *[flow[b, a - old] for a, b in path if a >= old])
            for a, b in path:
                if a < old:
                    flow[a, b - old] += amount
                else:
                    flow[b, a - old] -= amount
            left[source] -= amount
            room[end - old] -= amount
    return flow


def cheapest_flow(supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """The same for many old shards. Those with equal costs count as one, of which at most one more than there are new
    shards is left by default; its flow is then dealt to them in order, which costs the same."""
    kinds, of = np.unique(np.asarray(cost, np.int64).reshape(len(supply), len(capacity)), axis=0, return_inverse=True)
    of = of.ravel()
    of_kinds = min_cost_flow(np.bincount(of, supply, len(kinds)).astype(np.int64).tolist(), capacity.tolist(), kinds)
    flow = np.zeros((len(supply), len(capacity)), np.int64)
    for kind in range(len(kinds)):
        mine = np.flatnonzero(of == kind)
        ends, cuts = np.cumsum(supply[mine])[:, None], np.cumsum(of_kinds[kind])
        shared = np.minimum(ends, cuts) - np.maximum(ends - supply[mine][:, None], cuts - of_kinds[kind])
        flow[mine] = np.maximum(shared, 0)
    return flow


def fill_flow(flow: np.ndarray, owner: np.ndarray, size: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """The new shard of each block. Large blocks go first, each where most of its old shard's
    flow is still open; then small blocks even out what whole blocks couldn't meet."""
    open_ = flow.astype(np.float64)
    shard = np.zeros(len(size), np.int64)
    for block in np.argsort(-size, kind="stable"):
        to = int(np.argmax(open_[owner[block]]))
        open_[owner[block], to] -= size[block]
        shard[block] = to
    over = np.bincount(shard, size, len(capacity)) - capacity
    for _ in range(4 * len(capacity)):
        high, low = int(np.argmax(over)), int(np.argmin(over))
        gap = (over[high] - over[low]) / 2
        mine = np.flatnonzero(shard == high)
        fits = mine[size[mine] < 2 * gap]
        if len(fits) == 0:
            break
        best = fits[np.argmin(np.abs(size[fits] - gap))]
        shard[best] = low
        over[high] -= size[best]
        over[low] += size[best]
    return shard


def _source(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """The table with each row's file and place in it, and the names of its own columns but ``shard`` and ``slot``.
    The own columns go into a struct, so that none can clash with a name used here."""
    table = spark.read.option("recursiveFileLookup", "true").parquet(path)
    own = [c for c in table.columns if c not in ("shard", "slot")]
    return table.select(F.struct(*[f"`{c}`" for c in own]).alias("own"), F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.row_index").alias("_row")), own


def reshard(spark: SparkSession, path: str, shards: int | list[float], text_column: str = "text",
            cost=None) -> tuple[DataFrame, dict]:
    """Rewrite a Parquet table into new shards; its rows with ``shard`` and ``slot``, and a report.

    ``shards`` is their number, or their relative capacities. A row weighs the UTF-8 bytes
    of its text plus one, a row without text one. ``slot`` numbers a shard's rows from 0
    without gaps. An empty table gives empty shards. Columns named ``shard`` or ``slot``
    are replaced. The report has the flow in bytes and the shards that were rewritten.
    """
    source, own = _source(spark, path)
    rows = source.count()
    per_block = max(1, -(-rows // MAX_BLOCKS))
    block = F.floor(F.col("_row") / per_block)
    size = F.coalesce(F.octet_length(F.col("own")[text_column]), F.lit(0)).cast("long") + 1
    found = sorted(tuple(r) for r in source.groupBy("_file", block.alias("_block"))
                   .agg(F.sum(size), F.count("*")).collect())
    files = sorted({f for f, *_ in found})
    parts = [f.rsplit("/", 2)[-2] for f in files]
    laid_out = bool(files) and all(p.startswith("shard=") for p in parts)
    number = {f: int(p[6:]) if laid_out else k for k, (f, p) in enumerate(zip(files, parts))}
    weights = np.ones(shards) if isinstance(shards, int) else np.asarray(shards, np.float64)
    old = 1 + max(number.values(), default=0)
    owner = np.array([number[f] for f, *_ in found], np.int64)
    sizes, counts = (np.array([r[k] for r in found], np.int64) for k in (2, 3))
    supply = np.bincount(owner, sizes, old).astype(np.int64)
    edges = np.round(np.cumsum(weights) / weights.sum() * supply.sum()).astype(np.int64)
    capacity = np.diff(np.concatenate([[0], edges]))
    if cost is None:
        cost = (np.arange(old)[:, None] != np.arange(len(weights))[None, :]).astype(np.int64)
    flow = cheapest_flow(supply, capacity, cost)
    shard = fill_flow(flow, owner, sizes, capacity)
    moved = shard != owner
    rewritten = set(range(len(weights))) if not laid_out else set(shard[moved]) | set(owner[moved])
    plan, used = [], np.zeros(len(weights), np.int64)
    for (file, number_, *_), to, count in zip(found, shard.tolist(), counts.tolist()):
        plan.append((file, number_, to, int(used[to])))
        used[to] += count
    # one line per block, at most MAX_BLOCKS and one more per file
    plan = F.broadcast(spark.createDataFrame(plan, PLAN_SCHEMA))
    target = new_work_dir(spark, "shards")
    placed = (source.withColumn("_block", block)
              .join(plan.withColumnsRenamed({"file": "_file", "block": "_block", "shard": "_shard"}),
                    ["_file", "_block"])
              .select("own.*", F.col("_shard").alias("shard"),
                      (F.col("first_slot") + F.col("_row") % per_block).alias("slot")))
    changed = F.col("shard").isin(*[int(s) for s in rewritten]) if rewritten else F.lit(False)
    placed.where(changed).write.partitionBy("shard").parquet(target)
    schema = placed.drop("shard").schema.add("shard", "integer")
    result = spark.read.schema(schema).parquet(target)
    if len(rewritten) < len(weights):
        result = result.unionByName(placed.where(~changed))
    report = {"flow": flow, "moved_bytes": int(sizes[moved].sum()), "rewritten": sorted(int(s) for s in rewritten)}
    return result.select(*[f"`{c}`" for c in own], "shard", "slot"), report
