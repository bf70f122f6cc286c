"""Groups of near-duplicate documents by a token-group matrix over word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches
``percent`` / 100; a document's component is all it reaches by links. No link between
different texts is lost:

1. A shingle that no other document has adds to no overlap. Blocks learn from hash
   buckets how common each shingle is. A document of which too few shingles occur
   elsewhere can't link with anything and leaves the join.
2. Documents with equal sets become one class. Classes are put into groups by their
   smallest shingle hash, which similar sets mostly share, and a group's tokens are
   stored as one union.
3. Two sets that link share one of their rarest shingles. The matrix of such shingles by
   group gives the pairs of groups that can hold a link.
4. For each pair, a class whose overlap with the other group's union is too small is set
   aside. Only if classes remain is the group opened and compared set by set.

Missing texts and texts without words have an empty set and link with nothing, and a
document without an id has no component of its own (NULL) unless it links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm import blocks as B
from cardwatch.llm.text_arrays import mix, shingle_hashes
from cardwatch.operators.components import connected_components

WORDS = 5
PERCENT = 80
GROUP_TOKENS = 200_000

SET_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, tokens binary, spread long"
CLASS_SCHEMA = "grp long, token long"
LINK_SCHEMA = "a long, b long"
GROUP_SCHEMA = ("grp long, members array<struct<node:long,n_shingles:long,tokens:binary,label:long>>, "
                "links array<struct<a:long,b:long>>")
MEMBER = pa.struct({"node": pa.int64(), "n_shingles": pa.int64(), "tokens": pa.binary(), "label": pa.int64()})
LINK = pa.struct({"a": pa.int64(), "b": pa.int64()})
#: Sets that are compared at a time: a few at first, as they may connect all others, then many.
FIRST_ROWS, MOST_ROWS = 8, 4096
#: Common tokens that are looked at together.
COMMON_TOKENS = 2_000_000


def _block_keys(block: B.Block, words: int) -> tuple[np.ndarray, ...]:
    tokens, bounds = shingle_hashes(block.data, block.bounds, words)
    keys, of, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    return tokens, bounds, keys, of, counts


def _count_blocks(payloads: list[bytes]) -> list[bytes]:
    """For each key how many blocks have it, on a logarithmic scale."""
    keys = np.concatenate([np.frombuffer(p, "<u4") for p in payloads])
    _, of, counts = np.unique(keys, return_inverse=True, return_counts=True)
    level = np.minimum(255, 1 + np.floor(8 * np.log2(counts))).astype(np.uint8)[of]
    bounds = np.concatenate([[0], np.cumsum([len(p) // 4 for p in payloads])])
    return [level[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


def _needed(size, percent: int):
    """The least overlap that a set of this size has with any set it links with."""
    return (size * percent + 99) // 100


def shingle_sets(documents: DataFrame, id_column: str, text_column: str, words: int,
                 percent: int) -> DataFrame:
    """One row per document with a fingerprint of its shingle set; ``tokens`` has the shingles
    that occur elsewhere, rarest first, and is NULL where the document can't link."""
    blocks = B.pack(documents, id_column, text_column)
    buckets = B.bucket_count(blocks)

    def question(block, _):
        keys = _block_keys(block, words)[2]
        order, bounds = B.by_bucket(keys, buckets)
        low = (keys & np.uint64(0xFFFFFFFF)).astype("<u4")[order]
        return [(b, low[i:j].tobytes()) for b, (i, j) in enumerate(zip(bounds, bounds[1:])) if j > i]

    def sets(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                block, said = B.opened(batch, row), B.answers_of(batch, row)
                tokens, bounds, keys, of, counts = _block_keys(block, words)
                order, cuts = B.by_bucket(keys, buckets)
                level = np.zeros(len(keys), np.uint8)
                for b, (i, j) in enumerate(zip(cuts, cuts[1:])):
                    if j > i:
                        level[order[i:j]] = np.frombuffer(said[b], np.uint8)
                shared = ((level > 1) | (counts > 1))[of]
                level = level[of]
                totals = [np.concatenate([[np.uint64(0)], np.cumsum(v, dtype=np.uint64)])
                          for v in (mix(tokens), mix(tokens ^ np.uint64(0x5851F42D4C957F2D)))]
                a, b = (np.diff(t[bounds]).view(np.int64) for t in totals)
                size = np.diff(bounds)
                common = np.diff(np.concatenate([[0], np.cumsum(shared)])[bounds])
                packed, spread = [None] * len(size), np.zeros(len(size), np.int64)
                for d in np.flatnonzero((common >= _needed(size, percent)) & (size > 0)):
                    part = slice(bounds[d], bounds[d + 1])
                    mine, rank = tokens[part][shared[part]], level[part][shared[part]]
                    mine = mine[np.lexsort((mine, rank))]
                    packed[d] = mine.tobytes()
                    spread[d] = mix(mine).min().view(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(block.ids, mask=block.ids == B.NO_ID), "n_shingles": size,
                    "set_a": a, "set_b": b, "tokens": pa.array(packed, pa.binary()), "spread": spread})

    answers = B.ask(blocks, question, _count_blocks)
    return B.saved(B.with_answers(blocks, answers).mapInArrow(sets, SET_SCHEMA), "shingle-sets")


def _group_tokens(batches):
    """The matrix: which groups have a set with this shingle among its rarest."""
    for batch in batches:
        groups, tokens = batch.column("grp").to_numpy(), batch.column("rarest")
        data = [np.frombuffer(t.as_py(), np.int64) for t in tokens]
        if data:
            yield pa.RecordBatch.from_pydict({
                "grp": np.repeat(groups, [len(d) for d in data]), "token": np.concatenate(data)})


class _Group:
    def __init__(self, members: list[dict]):
        tokens = [np.frombuffer(m["tokens"], np.uint64) for m in members]
        self.node = np.array([m["node"] for m in members], np.int64)
        self.label = np.array([m["label"] for m in members], np.int64)
        self.size = np.array([m["n_shingles"] for m in members], np.int64)
        self.tokens = np.concatenate(tokens)
        self.owner = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
        self.union = np.unique(self.tokens)

    def rows_within(self, vocabulary: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
        """The sets that share enough with the vocabulary, and the columns and owners of their tokens in it."""
        at = np.searchsorted(vocabulary, self.tokens)
        at[at == len(vocabulary)] = 0
        hit = vocabulary[at] == self.tokens if len(vocabulary) else np.zeros(len(at), bool)
        column, owner = at[hit], self.owner[hit]
        row = np.flatnonzero(np.bincount(owner, minlength=len(self.size)) >= _needed(self.size, percent))
        place = np.full(len(self.size), -1)
        place[row] = np.arange(len(row))
        owner = place[owner]
        return row, column[owner >= 0], owner[owner >= 0]


def _overlaps(columns: np.ndarray, rows: np.ndarray, right_columns: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
    """How many tokens each left row shares with each right set, for those that share any. Right tokens are sorted."""
    low, high = np.searchsorted(right_columns, columns), np.searchsorted(right_columns, columns, side="right")
    count = high - low
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)
    pair, overlap = np.unique(np.repeat(rows, count) << 32 | right[at], return_counts=True)
    return pair >> 32, pair & 0xFFFFFFFF, overlap


def group_links(one: _Group, two: _Group, percent: int) -> list[tuple[int, int]]:
    """Links between two groups (or within one), without those that others already imply.

    Some sets at a time are compared with the sets that they aren't connected with yet. In a cluster of near
    copies the first few connect all others, which then need no comparison: time and memory grow with the cluster's
    tokens, not with its pairs.
    """
    both = one.union if one is two else np.intersect1d(one.union, two.union, assume_unique=True)
    left, left_column, left_owner = one.rows_within(both, percent)
    right, right_column, right_owner = two.rows_within(both, percent)
    if len(left) == 0 or len(right) == 0:
        return []
    order = np.argsort(right_column, kind="stable")
    right_column, right_owner = right_column[order], right_owner[order]
    bounds = np.searchsorted(left_owner, np.arange(len(left) + 1))
    _, labels = np.unique(np.concatenate([one.label[left], two.label[right]]), return_inverse=True)
    part, of_left, of_right = np.arange(labels.max() + 1), labels[:len(left)], labels[len(left):]

    out, waiting, most = [], np.arange(len(left)), FIRST_ROWS
    while len(waiting):
        parts = part[of_right]
        if (parts == parts[0]).all():
            waiting = waiting[part[of_left[waiting]] != parts[0]]
        waiting = waiting[np.argsort(part[of_left[waiting]], kind="stable")]
        rows = waiting[:most]
        if len(rows) == 0:
            break
        mine = part[of_left[rows]]
        apart = parts[right_owner] != mine[0] if mine[0] == mine[-1] else np.ones(len(right_owner), bool)
        columns, owners = right_column[apart], right_owner[apart]
        # as many rows as have a bounded number of tokens in common with the other side, one at least
        token = np.concatenate([np.arange(bounds[r], bounds[r + 1]) for r in rows])
        common = np.searchsorted(columns, left_column[token], side="right") - np.searchsorted(columns, left_column[token])
        size = np.diff(bounds)[rows]
        work = np.concatenate([[0], np.cumsum(common)])[np.cumsum(size)]
        taken = max(1, int(np.searchsorted(work, COMMON_TOKENS, side="right")))
        rows, token = rows[:taken], token[:size[:taken].sum()]
        waiting, most = waiting[taken:], MOST_ROWS
        a, b, overlap = _overlaps(left_column[token], left_owner[token], columns, owners)
        linked = 100 * overlap >= percent * (one.size[left[a]] + two.size[right[b]] - overlap)
        a, b = a[linked], b[linked]
        if len(a) == 0:
            continue
        # one link is enough for each two parts
        joined, first = np.unique(part[of_left[a]] << 32 | part[of_right[b]], return_index=True)
        parent = np.arange(len(part)).tolist()

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        for pair, k in zip(joined.tolist(), first.tolist()):
            x, y = root(pair >> 32), root(pair & 0xFFFFFFFF)
            if x != y:
                parent[x] = y
                out.append((int(one.node[left[a[k]]]), int(two.node[right[b[k]]])))
        part = np.array([root(x) for x in range(len(parent))])[part]
    return out


def _connected(group: _Group, links: list[tuple[int, int]]) -> np.ndarray:
    """A label for each of a group's sets, equal for those that links connect."""
    parent = {int(n): int(n) for n in group.node}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in links:
        parent[root(a)] = root(b)
    return np.array([root(int(n)) for n in group.node], np.int64)


def near_duplicate_components(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                              words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id."""
    sets = shingle_sets(documents, id_column, text_column, words, percent)
    classes = (sets.where("tokens IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("node"), F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("tokens").alias("tokens"), F.any_value("spread").alias("spread")))
    classes = B.saved(classes, "shingle-classes")
    # similar sets mostly share their smallest hash; a large group is split evenly
    parts = classes.groupBy("spread").agg(
        F.ceil(F.sum(F.length("tokens")) / F.lit(8 * GROUP_TOKENS)).alias("parts"))
    placed = classes.join(parts, "spread").withColumn(
        "grp", F.xxhash64("spread", F.pmod(F.xxhash64("node"), F.col("parts"))))
    rarest = F.length("tokens") / 8 - F.floor((F.col("n_shingles") * percent + 99) / 100) + 1
    tokens = (placed.select("grp", F.substring("tokens", F.lit(1), (rarest * 8).cast("int")).alias("rarest"))
              .mapInArrow(_group_tokens, CLASS_SCHEMA).distinct())
    pairs = (tokens.alias("x").join(tokens.alias("y"), F.expr("x.token = y.token AND x.grp < y.grp"))
             .selectExpr("x.grp AS one", "y.grp AS two").distinct())

    def inside(batches):
        """Links within each group, and the group with its connected sets labelled alike."""
        for batch in batches:
            for grp, members in zip(batch.column("grp").to_pylist(), batch.column("members")):
                members = members.as_py()
                group = _Group([{**m, "label": m["node"]} for m in members])
                links = group_links(group, group, percent) if len(members) > 1 else []
                for m, label in zip(members, _connected(group, links).tolist()):
                    m["label"] = label
                yield pa.RecordBatch.from_pydict({
                    "grp": pa.array([grp], pa.int64()), "members": pa.array([members], pa.list_(MEMBER)),
                    "links": pa.array([[{"a": a, "b": b} for a, b in links]], pa.list_(LINK))})

    groups = B.saved(placed.groupBy("grp").agg(F.collect_list(F.struct("node", "n_shingles", "tokens")).alias("members"))
                     .mapInArrow(inside, GROUP_SCHEMA), "token-groups")

    def between(batches):
        for batch in batches:
            found = []
            for one, two in zip(batch.column("left_members"), batch.column("right_members")):
                found += group_links(_Group(one.as_py()), _Group(two.as_py()), percent)
            yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in found], pa.int64()),
                                              "b": pa.array([b for _, b in found], pa.int64())})

    def compared(pairs: DataFrame) -> DataFrame:
        return (pairs.join(groups.selectExpr("grp AS one", "members AS left_members"), "one")
                .join(groups.selectExpr("grp AS two", "members AS right_members"), "two")
                .select("left_members", "right_members").mapInArrow(between, LINK_SCHEMA))

    edges = groups.select(F.explode("links").alias("l")).select("l.a", "l.b")
    # the parts of a large group meet their first part; those that it connects as a whole needn't meet each other
    hub = F.xxhash64("spread", F.lit(0).cast("long"))
    spokes = placed.where("parts > 1").select(hub.alias("one"), F.col("grp").alias("two")).where("one <> two").distinct()
    if not parts.where("parts > 1").isEmpty():
        edges = B.saved(edges.unionByName(compared(spokes)), "first-links")
        component = connected_components(edges, "a", "b")
        whole = (placed.select("grp", "node").join(component, "node", "left").groupBy("grp")
                 .agg(F.min(F.coalesce("component", "node")).alias("least"), F.max(F.coalesce("component", "node")).alias("most")))
        whole = B.saved(whole.where("least = most").select("grp", "least"), "connected-groups")
        pairs = (pairs.join(whole.selectExpr("grp AS one", "least AS a"), "one", "left")
                 .join(whole.selectExpr("grp AS two", "least AS b"), "two", "left")
                 .where("a IS NULL OR b IS NULL OR a <> b").select("one", "two"))
    found = connected_components(edges.unionByName(compared(pairs)), "a", "b")
    labels = classes.join(found, classes["node"] == found["node"], "left").select(
        "set_a", "set_b", F.coalesce("component", classes["node"]).alias("component_id"))
    alone = sets.where("tokens IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    linked = (sets.where("tokens IS NOT NULL").join(labels, ["set_a", "set_b"], "left")
              .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
    return alone.unionByName(linked)
