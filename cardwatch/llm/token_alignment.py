"""Alignment of two tokenizers' tokens over the same texts.

A byte-level vocabulary (side A) and a sentence-piece model (side B) cut the same bytes
differently. ``pandas.merge_asof``, keyed by text, finds for each token start the token of the other
side that covers it. Both directions together give every overlap; tokens that end at the same
byte close a group, inside which the ids of A stand for the ids of B.

Which ids belong together is a matter of the whole corpus: ``with_link_counts`` adds up how often
each pair of ids overlaps anywhere and gives the counts back to the documents. Documents travel in blocks;
a block sends each pair of ids once, however often it holds it.

Both tokenizers see a space before each text, which the sentence-piece model adds itself. A missing or
empty text has no tokens, nor has one that the sentence-piece model doesn't give back byte for byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.blocks import bound_arrow_batches
from cardwatch.llm.packing import byte_level_encoder
from cardwatch.plans.storage import new_work_dir

#: Characters that are aligned at a time. A longer text is cut where a space stands between two word
#: characters: no token of either side reaches from a word over the space after it.
PART = 400_000
CUT = re.compile(r"(?<=\w) (?=\w)")
#: Pairs of ids that a block holds before it is closed, counted by document.
BLOCK_PAIRS = 1_000_000
ALIGNED = pa.schema([("doc_id", pa.int64()), *[(n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")],
                     ("groups", pa.string()), ("pairs", pa.binary()), ("pair_links", pa.binary())])
ALIGNED_SQL = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, "
               "pair_links binary")


def parts_of(text: str) -> list[str]:
    """A text in parts of about ``PART`` characters that both sides encode as they encode the whole.
    The space at a cut is left out, as each part gets one in front again."""
    parts, start = [], 0
    while len(text) - start > PART:
        cut = CUT.search(text, start + PART)
        if not cut:
            break
        parts.append(text[start:cut.start()])
        start = cut.end()
    return [*parts, text[start:]]


class Aligner:
    """Both tokenizers with the byte length and the printed form of each of their ids."""

    def __init__(self, byte_level_path: str, sentence_piece_path: str):
        import sentencepiece
        self.encode_a, entries = byte_level_encoder(byte_level_path)
        self.model = sentencepiece.SentencePieceProcessor(model_file=sentence_piece_path)
        ids = range(self.model.get_piece_size())
        self.pieces = [bytes([int(self.model.id_to_piece(i)[1:-1], 16)]) if self.model.is_byte(i)
                       else self.model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        self.length_a = np.array([len(e) for e in entries], np.int64)
        self.length_b = np.array([len(p) for p in self.pieces], np.int64)
        # an id with what may follow it: the next id of its side, the other side, the next group
        sizes = (len(entries), len(self.pieces))
        self.printed = [f"{i}{mark}" for size, marks in zip(sizes, (",|", ",;")) for mark in marks for i in range(size)]
        self.sides = np.cumsum([0, sizes[0], sizes[0], sizes[1]])

    def align(self, texts: list[str]) -> list[tuple | None]:
        """Per text: tokens of A and B, groups, links, the printed groups, and the pairs of ids (A in the
        upper half) with their links. None where B doesn't give the text back."""
        of_b = self.model.encode(texts, num_threads=1)
        whole = [b"".join(map(self.pieces.__getitem__, ids)) == b" " + text.encode() for ids, text in zip(of_b, texts)]
        good = [k for k, ok in enumerate(whole) if ok]
        out: list[tuple | None] = [None] * len(texts)
        if not good:
            return out
        ids_a, ids_b = [self.encode_a(" " + texts[k]) for k in good], [np.array(of_b[k], np.int64) for k in good]
        n_a, n_b = (np.array([len(i) for i in ids]) for ids in (ids_a, ids_b))
        a, b = self._side(np.concatenate(ids_a), n_a, self.length_a), self._side(np.concatenate(ids_b), n_b, self.length_b)

        covered = [pd.merge_asof(one[["text", "start"]], other[["text", "start", "token"]], on="start", by="text")["token"]
                   .to_numpy() for one, other in ((a, b), (b, a))]
        id_a, id_b, start_a, start_b = (s[c].to_numpy() for c in ("id", "start") for s in (a, b))
        # tokens that start together find each other twice, so the second direction leaves them out
        later = start_a[covered[1]] != start_b
        pair = np.concatenate([id_a << 16 | id_b[covered[0]], id_a[covered[1][later]] << 16 | id_b[later]])
        text = np.concatenate([a["text"].to_numpy(), b["text"].to_numpy()[later]])
        key, links = np.unique(text << 32 | pair, return_counts=True)

        # where both sides start a token, the group before is closed
        opens_a, opens_b = start_b[covered[0]] == start_a, ~later
        group_a, group_b = np.cumsum(opens_a), np.cumsum(opens_b)
        printed = self._print(id_a, id_b, opens_a, opens_b, group_a, group_b)
        ends = np.cumsum(n_a + n_b)
        first_a, first_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
        groups = group_a[first_a + n_a - 1] - group_a[first_a] + 1
        extra = np.diff(np.concatenate([[0], np.cumsum(later)])[np.append(first_b, len(later))])
        cuts = np.searchsorted(key >> 32, np.arange(len(good) + 1))
        for j, k in enumerate(good):
            mine = slice(cuts[j], cuts[j + 1])
            shown = "".join(map(self.printed.__getitem__, printed[ends[j] - n_a[j] - n_b[j]:ends[j]].tolist()))[:-1]
            out[k] = (n_a[j], n_b[j], groups[j], n_a[j] + extra[j], shown, key[mine] & 0xFFFFFFFF, links[mine])
        return out

    @staticmethod
    def _side(ids: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> pd.DataFrame:
        """One row per token: its text, and its first byte in all texts laid end to end."""
        size = lengths[ids]
        return pd.DataFrame({"text": np.repeat(np.arange(len(counts)), counts), "start": np.cumsum(size) - size,
                             "token": np.arange(len(ids)), "id": ids.astype(np.int64)})

    def _print(self, id_a, id_b, opens_a, opens_b, group_a, group_b) -> np.ndarray:
        """Places in ``printed`` for all tokens, group by group, A before B."""
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        before_b, up_to_a = np.cumsum(in_b) - in_b, np.cumsum(in_a)
        last_a, last_b = np.append(opens_a[1:], True), np.append(opens_b[1:], True)
        out = np.empty(len(id_a) + len(id_b), np.int64)
        out[np.arange(len(id_a)) + before_b[group_a]] = id_a + self.sides[last_a.astype(int)]
        out[np.arange(len(id_b)) + up_to_a[group_b]] = id_b + self.sides[2 + last_b.astype(int)]
        return out


def _joined(parts: list[tuple | None]) -> tuple:
    """One document's row from its parts."""
    if not parts or any(p is None for p in parts):
        return (0, 0, 0, 0, "", b"", b"")
    counts = [int(sum(p[k] for p in parts)) for k in range(4)]
    pairs, links = parts[0][5:]
    if len(parts) > 1:
        pairs, place = np.unique(np.concatenate([p[5] for p in parts]), return_inverse=True)
        links = np.bincount(place, np.concatenate([p[6] for p in parts]))
    return (*counts, ";".join(p[4] for p in parts), pairs.astype("<u4").tobytes(), links.astype("<u4").tobytes())


def align_tokens(documents: DataFrame, byte_level_path: str, sentence_piece_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: its tokens on both sides, groups and links, the groups as text
    (``a1,a2|b1;a3|b2,b3``), and its distinct pairs of ids with their links (little-endian 32-bit, A
    in the upper half). Rows that share an id are aligned separately; an empty table gives no rows.
    Both files must be readable by every worker."""
    bound_arrow_batches(documents.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level_path, sentence_piece_path)

        def flush(ids: list, sizes: list[int], parts: list[str]) -> pa.RecordBatch:
            found, rows, at = [], [], 0
            held: list[str] = []
            for part in parts:  # never more than about two parts' characters at a time
                if held and sum(map(len, held)) + len(part) > PART:
                    found += aligner.align(held)
                    held = []
                held.append(part)
            found += aligner.align(held) if held else []
            for doc, size in zip(ids, sizes):
                rows.append((doc, *_joined(found[at:at + size])))
                at += size
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), ALIGNED)], schema=ALIGNED)

        for batch in batches:
            ids, sizes, parts, length = [], [], [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                new = parts_of(text) if text else []
                ids.append(doc)
                sizes.append(len(new))
                parts += new
                length += len(text or "")
                if length >= PART:
                    yield flush(ids, sizes, parts)
                    ids, sizes, parts, length = [], [], [], 0
            if ids:
                yield flush(ids, sizes, parts)

    return documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(rows, ALIGNED_SQL)


def _blocks(aligned: DataFrame) -> DataFrame:
    """Documents gathered to blocks, written once. ``rows`` holds a block's documents, ``pairs`` its distinct pairs of
    ids and ``pair_links`` the links of each."""
    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            pairs, place = np.unique(_flat(table["pairs"]), return_inverse=True)
            total = np.bincount(place, _flat(table["pair_links"]), len(pairs)).astype(np.int64)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_table(table)
            return pa.RecordBatch.from_pydict({
                "block": pa.array([number], pa.int64()), "rows": [sink.getvalue().to_pybytes()],
                "pairs": pa.array([pairs.astype(np.int64)], pa.list_(pa.int64())),
                "pair_links": pa.array([total], pa.list_(pa.int64()))})

        for batch in batches:
            held.append(batch)
            size += len(_flat(batch.column("pairs")))
            if size >= BLOCK_PAIRS:
                yield block()
                number, held, size = number + 1, [], 0
        if held:
            yield block()

    spark, path = aligned.sparkSession, new_work_dir(aligned.sparkSession, "aligned-tokens")
    schema = "block long, rows binary, pairs array<long>, pair_links array<long>"
    # small batches, so that a block is closed soon after it is full
    aligned.mapInArrow(gathered, schema).write.option("compression", "zstd").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _flat(column) -> np.ndarray:
    """All 32-bit numbers of a binary column, end to end."""
    return np.frombuffer(b"".join(column.to_pylist()), "<u4")


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Add ``count_sum``, the sum over a document's links of how often their pair of ids is linked in the
    whole table, and ``n_best``, the links whose pair is the most frequent one of its B id (ties included).
    The pairs themselves are left out; all other columns stay."""
    blocks = _blocks(aligned)
    pairs = blocks.select(F.explode(F.arrays_zip("pairs", "pair_links")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(
        F.sum("p.pair_links").alias("total"))
    # a B id has at most as many pairs as the other vocabulary has ids
    highest = F.max("total").over(Window.partitionBy(F.col("pair") % 65536))
    counts = pairs.withColumn("best", F.col("total") == highest)
    answers = (blocks.select("block", F.explode("pairs").alias("pair")).join(counts, "pair")
               .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("pair", "total", "best"))).alias("counts")))
    kept = [f for f in aligned.schema.fields if f.name not in ("pairs", "pair_links")]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["n_best long", "count_sum long"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                with pa.ipc.open_stream(batch.column("rows")[k].as_py()) as reader:
                    table = reader.read_all().combine_chunks()
                ends = np.cumsum([0] + [len(p) // 4 for p in table["pairs"].to_pylist()])
                answer = batch.column("counts")[k].values
                pair, total, best = (answer.field(c).to_numpy(zero_copy_only=False) if answer is not None and len(answer)
                                     else np.zeros(0, np.int64) for c in range(3))
                at, links = np.searchsorted(pair, _flat(table["pairs"])), _flat(table["pair_links"]).astype(np.int64)
                columns = [table[f.name].combine_chunks() for f in kept]
                for values in (links * best[at], links * total[at]):
                    columns.append(pa.array(np.diff(np.concatenate([[0], np.cumsum(values)]).astype(np.int64)[ends])))
                yield from pa.table(columns, names=[f.name for f in kept] + ["n_best", "count_sum"]).to_batches()

    return blocks.select("block", "rows").join(answers, "block", "left").mapInArrow(counted, schema)
