"""Repair of conversation structure with the fewest edits, by a Viterbi search that runs in parallel.

A repaired conversation is empty, or has an optional system turn and then user and assistant turns in
alternation, the last one by the assistant. Turns may be kept, given to the user or the assistant, deleted, or
inserted with an empty text. Blank turns and repetitions must go; a turn that is cut off costs more unless it goes.

The search is a chain of steps over the costs of four states, from the last turn to the first. Such chains forget
where they started: after some turns the costs from any start differ by a constant only, which
changes no decision. So long conversations fall into chunks that start from a guess, all at once. A chunk whose guess
proves wrong by more than a constant runs again from its successor's costs, until none is left. The edits are then
traced from the first turn on, in each chunk from all four states, of which the predecessor's last one counts.

The same holds twice: for pieces inside a task, as NumPy vectors, and for chunks of the table, as Spark groups. Only
turn numbers, roles and digests take part; texts stay where they are until the edits are known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.blocks import bound_arrow_batches, saved

CHUNK = 1 << 16
PIECE = 256
DELETE, RENAME, INSERT, CUT_OFF = 2, 1, 5, 5
FINE, TRUNCATED, GONE = 0, 1, 2
FAULTS = ("blank", "duplicate", "truncated")

# States: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
NEXT = np.array([2, 2, 3, 2])      # the state after the user or assistant turn that is due
AT_END = np.array([0, 2 * INSERT, INSERT, 0])
CLOSING = ("", "ua", "a", "")
NEVER = 1 << 40
_KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
# by code (role initial * 3 + fault) and state: where keeping leads to, and what keeping and renaming cost
KEEP_TO = np.array([[_KEPT.get((s, r), s) for s in range(4)] for r in "sua-" for _ in range(3)])
KEEP_COST = np.array([[NEVER if f == GONE or (s, r) not in _KEPT else CUT_OFF * f for s in range(4)]
                      for r in "sua-" for f in range(3)])
RENAME_COST = np.array([[NEVER if f == GONE else RENAME + CUT_OFF * f] * 4 for _ in "sua-" for f in range(3)])
# what happens at a turn, by state, insertions before it, and D, K or a new role
_DUE = [["a" if state == 2 else "u" for state in (s, NEXT[s], NEXT[NEXT[s]])] for s in range(4)]
ACTIONS = np.array(["".join(due[:n]) + ("D", "K", due[n].upper())[d] for due in _DUE for n in range(3) for d in range(3)], object)
AUDIT = str.maketrans("uaUA", "IIRR")
NAMES = {"u": "user", "a": "assistant", "U": "user", "A": "assistant"}


def _before(after: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Costs from before each turn to the end, by state, given those from after it."""
    kept = np.take_along_axis(after, KEEP_TO[code], 1) + KEEP_COST[code]
    cost = np.minimum(np.minimum(after + DELETE, kept), after[:, NEXT] + RENAME_COST[code])
    return np.minimum(np.minimum(cost, cost[:, NEXT] + INSERT), cost[:, NEXT[NEXT]] + 2 * INSERT)


def _parallel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether cost vectors differ by a constant only."""
    return np.ptp(a - b, axis=1) == 0


class Fragments:
    """Runs of consecutive turns, each of one conversation, cut into pieces that are searched side by side."""

    def __init__(self, code: np.ndarray, bounds: np.ndarray, right: np.ndarray):
        """``right`` has the costs from each run's end on."""
        self.code = code
        sizes = np.diff(bounds)
        count = -(-sizes // PIECE)
        self.owner = np.repeat(np.arange(len(sizes)), count)
        self.start = bounds[:-1][self.owner] + PIECE * (np.arange(len(self.owner)) - (np.cumsum(count) - count)[self.owner])
        self.end = np.minimum(self.start + PIECE, bounds[1:][self.owner])
        last = self.end == bounds[1:][self.owner]
        self.first = np.cumsum(count) - count
        given = np.where(last[:, None], right[self.owner], AT_END)
        self.after = np.empty((len(code), 4), np.int64)
        left = np.empty((len(self.owner), 4), np.int64)
        todo = np.arange(len(self.owner))
        while len(todo):
            todo = todo[np.argsort(self.start[todo] - self.end[todo], kind="stable")]
            costs, size = given[todo] - given[todo].min(axis=1, keepdims=True), (self.end - self.start)[todo]
            for t in range(size[0]):
                n = np.searchsorted(-size, -t)
                rows = self.end[todo[:n]] - 1 - t
                self.after[rows] = costs[:n]
                costs[:n] = _before(costs[:n], code[rows])
            left[todo] = costs
            wrong = np.flatnonzero(~last[:-1] & ~_parallel(left[1:], given[:-1]))
            given[wrong] = left[wrong + 1]
            todo = wrong
        self.left = left[self.first]
        self._trace()

    def _trace(self) -> None:
        """The least edits of every turn from each state that its piece may start in."""
        size = self.end - self.start
        order = np.argsort(-size, kind="stable")
        state = np.tile(np.arange(4), (len(order), 1))
        self.action = np.empty((len(self.code), 4), np.int8)
        for t in range(size[order[0]] if len(order) else 0):
            n = np.searchsorted(-size[order], -t)
            rows = self.start[order[:n]] + t
            now, after, code = state[:n], self.after[rows], self.code[rows]
            costs, was, inserted = _before(after, code), now, np.zeros((n, 4), np.int64)

            def at(table: np.ndarray, states: np.ndarray) -> np.ndarray:
                return np.take_along_axis(table, states, 1)

            for _ in range(2):
                insert = (at(after, now) + DELETE != at(costs, now)) & (at(costs, NEXT[now]) + INSERT == at(costs, now))
                now, inserted = np.where(insert, NEXT[now], now), inserted + insert
            delete = at(after, now) + DELETE == at(costs, now)
            to = at(KEEP_TO[code], now)
            keep = ~delete & (at(after, to) + at(KEEP_COST[code], now) == at(costs, now))
            self.action[rows] = was * 9 + inserted * 3 + np.where(delete, 0, np.where(keep, 1, 2))
            state[:n] = np.where(delete, now, np.where(keep, to, NEXT[now]))
        self.out = np.empty((len(order), 4), np.int64)
        self.out[order] = state

    def followed(self, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each piece's first state and each run's last one, given every run's first state."""
        begins = np.empty(len(self.owner), np.int64)
        begins[self.first] = entry
        ends = self.out[self.first, entry]
        for k in np.flatnonzero(np.diff(self.owner, prepend=-1) == 0):  # in order, so the one before is known
            begins[k] = self.out[k - 1, begins[k - 1]]
            ends[self.owner[k]] = self.out[k, begins[k]]
        return begins, ends


def _runs(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """A chunk's turns in order, and the bounds of its conversations."""
    table = table.sort_by("place").combine_chunks()
    key = table["conversation"].combine_chunks().dictionary_encode().indices.to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(np.diff(key)) + 1, [len(key)]])


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    return np.array([v or AT_END for v in column.to_pylist()], np.int64).reshape(-1, 4)


def _edges(table: pa.Table) -> pa.Table:
    """One row for a conversation's turns in one chunk: the costs before them, and the last state for each first one."""
    table, bounds = _runs(table)
    right = _vectors(table["right"].slice(0, 1))
    run = Fragments(table["code"].to_numpy(), bounds, right)
    ends = [int(run.followed(np.array([s]))[1][0]) for s in range(4)]
    return pa.table({"conversation": table["conversation"].slice(0, 1), "chunk": table["chunk"].slice(0, 1),
                     "right": pa.array(right.tolist(), pa.list_(pa.int64())),
                     "left": pa.array((run.left - run.left.min()).tolist(), pa.list_(pa.int64())),
                     "ends": pa.array([ends], pa.list_(pa.int64()))})


def _entries(table: pa.Table) -> pa.Table:
    """The state in which each chunk of a conversation starts."""
    table, state, entry = table.sort_by("chunk"), 0, []
    for ends in table["ends"].to_pylist():
        entry.append(state)
        state = ends[state]
    last = pa.array([False] * (len(entry) - 1) + [True])
    return pa.table({"conversation": table["conversation"], "chunk": table["chunk"], "right": table["right"],
                     "entry": pa.array(entry, pa.int64()), "last": last})


def _edits(table: pa.Table) -> pa.Table:
    """What happens at every turn of a chunk."""
    table, bounds = _runs(table)
    starts = pa.array(bounds[:-1])
    head = table.take(starts)
    run = Fragments(table["code"].to_numpy(), bounds, _vectors(head["right"]))
    begins, ends = run.followed(head["entry"].fill_null(0).to_numpy())
    owner = np.repeat(np.arange(len(run.start)), run.end - run.start)
    actions = ACTIONS[run.action[np.arange(len(owner)), begins[owner]]]
    for k in np.flatnonzero(head["last"].fill_null(True).to_numpy()):
        actions[bounds[k + 1] - 1] += CLOSING[ends[k]]
    return pa.table({"row": table["row"], "place": table["place"], "fault": table["fault"], "edits": pa.array(actions, pa.string())})


def _crossing(steps: DataFrame) -> DataFrame | None:
    """For conversations that several chunks share, each chunk's costs at its end and its first state. None if
    there is no such conversation."""
    # a chunk shares at most its first and its last conversation
    ends = steps.groupBy("chunk").agg(F.min("conversation").alias("a"), F.max("conversation").alias("b"))
    parts = ends.select("chunk", F.explode(F.array_distinct(F.array("a", "b"))).alias("conversation"))
    shared = saved(parts.withColumn("n", F.count("*").over(Window.partitionBy("conversation"))).where("n > 1").drop("n"), "shared-chunks")
    if shared.isEmpty():
        return None
    columns = "conversation string, chunk long, right array<long>, left array<long>, ends array<long>"
    narrow = ["chunk", "conversation", "place", "code"]
    todo, done = shared.withColumn("right", F.lit(None).cast("array<long>")), None
    while True:
        found = (steps.select(*narrow).join(todo, ["chunk", "conversation"])
                 .groupBy("conversation", "chunk").applyInArrow(_edges, columns))
        if done is not None:
            found = found.unionByName(done.join(todo, ["conversation", "chunk"], "left_anti"))
        done = saved(found, "chunk-costs")
        follows = F.coalesce(F.lead("left").over(Window.partitionBy("conversation").orderBy("chunk")), F.array(*map(F.lit, AT_END.tolist())))
        shift = F.array_distinct(F.zip_with("given", "right", lambda a, b: a - b))
        todo = saved(done.withColumn("given", follows).where(F.size(shift) > 1).select(
            "conversation", "chunk", F.col("given").alias("right")), "wrong-guesses")
        if todo.isEmpty():
            return done.groupBy("conversation").applyInArrow(
                _entries, "conversation string, chunk long, right array<long>, entry long, last boolean")


def repair_conversations(turns: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Every turn with its ``fault`` (blank, duplicate, truncated or NULL) and its ``edits``.

    ``turns`` has conv_id, turn, role and text; other columns are left out. Turns are taken by number, missing
    ones first, then by role and a digest of the text; ``place`` rises in that order. A missing text is blank, a missing role
    none. Turns without a conv_id form one conversation. ``edits`` has a letter for each edit in order: K keeps the
    turn, D deletes it, U and A give it to the user or assistant, u and a insert an empty turn of theirs before or after
    it. Of all cheapest repairs it is the one whose edits come first in the order D, insert, K, new role.
    """
    spark = turns.sparkSession
    bound_arrow_batches(spark)
    rows = saved(turns.select(F.col("conv_id"), F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"),
                              F.col("text").cast("string").alias("text"), F.monotonically_increasing_id().alias("row")), "turns")
    space = r"[\x20\x09-\x0D]"
    text = F.coalesce("text", F.lit(""))
    described = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conversation"),
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.unhex(F.sha2(text, 256)).alias("digest"), "row",
        (~text.rlike(r"[^\x20\x09-\x0D]")).alias("blank"), (~text.rlike(rf"[.!?]{space}*\z")).alias("cut"))
    order = ["conversation", F.col("turn").asc_nulls_first(), "role", "digest", "row"]
    # the row number lets a range end between equal turns
    placed = saved(described.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("place", F.monotonically_increasing_id()), "ordered-turns")
    first = placed.groupBy("conversation", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = (F.when(F.col("blank"), FAULTS[0]).when(F.col("first").isNull(), FAULTS[1]).when(F.col("cut"), FAULTS[2]))
    first_letter = F.substring("role", 1, 1)
    initial = F.when(first_letter == "s", 0).when(first_letter == "u", 1).when(first_letter == "a", 2).otherwise(3)
    steps = saved(placed.join(first, "place", "left").withColumn("fault", fault).select(
        F.expr(f"place div {chunk}").alias("chunk"), "conversation", "place", "row", "fault",
        (initial * 3 + F.when(F.col("fault").isNull(), FINE).when(F.col("fault") == FAULTS[2], TRUNCATED).otherwise(GONE))
        .cast("long").alias("code")), "turn-codes")
    crossing = _crossing(steps)
    if crossing is None:
        steps = steps.selectExpr("*", "CAST(NULL AS array<long>) AS right", "CAST(NULL AS long) AS entry", "CAST(NULL AS boolean) AS last")
    else:
        steps = steps.join(crossing, ["conversation", "chunk"], "left")
    edits = steps.groupBy("chunk").applyInArrow(_edits, "row long, place long, fault string, edits string")
    return rows.join(edits, "row").drop("row")


def conversation_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, faults, adjacent roles out of order, the cost and the letters of its edits
    (K keep, R new role, D delete, I insert), and a digest of the repaired turns (``role:text`` by line).

    A task reads a conversation's turns one after the other and never holds them all. ``conv_id`` is a string.
    """
    schema = ("conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
              "repaired_sha256 string")

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, out, current, now = [c.split()[0] for c in schema.split(", ")], [], (), {}

        def close() -> None:
            if now:
                numbers = now["turns"]
                gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
                out.append((current[0], gaps, *(now[f] for f in FAULTS), now["illegal"], now["cost"],
                            "".join(now["edits"]), now["hash"].hexdigest()))

        def batch_of() -> pa.RecordBatch:
            kinds = [pa.string(), *[pa.int64()] * 6, pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

        for batch in batches:
            for conv, turn, role, text, fault, edits in zip(*[c.to_pylist() for c in batch.columns]):
                if current != (conv,):
                    close()
                    current, now = (conv,), {**dict.fromkeys(FAULTS, 0), "illegal": 0, "cost": 0, "edits": [], "turns": None,
                                             "before": None, "lines": 0, "hash": hashlib.sha256()}
                if turn is not None:
                    least, most, count = now["turns"] or (turn, turn - 1, 0)
                    now["turns"] = (least, turn, count + (turn != most))
                if fault:
                    now[fault] += 1
                initial = (role or "")[:1]
                if now["before"] is not None and now["before"] + initial not in ("su", "ua", "au"):
                    now["illegal"] += 1
                now["before"] = initial
                now["edits"].append(edits.translate(AUDIT))
                for edit in edits:
                    if edit == "D":
                        now["cost"] += DELETE
                        continue
                    now["cost"] += INSERT if edit in "ua" else (edit != "K") * RENAME + (fault == FAULTS[2]) * CUT_OFF
                    line = f"{NAMES.get(edit, role)}:{'' if edit in 'ua' else text}"
                    now["hash"].update(("\n" * (now["lines"] > 0) + line).encode())
                    now["lines"] += 1
            if len(out) >= 1000:
                yield batch_of()
                out.clear()
        close()
        if out:
            yield batch_of()

    return (repaired.select(F.col("conv_id").cast("string"), "turn", "role", "text", "fault", "edits", "place")
            .repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place").mapInArrow(reports, schema))
