"""Pack token sequences into fixed windows in one pass and bounded space.

Every partition keeps a fixed number of open windows. A document's full
windows leave at once; its tail goes to the open window it fits best. Where it
fits none, the fullest one leaves, after taking the head of the tail if both
parts stay worth reading. At the end the open windows are merged, and what is
left over is cut at powers of two, which need no padding. No shuffle takes
place and memory doesn't grow with the partition.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEQUENCE_BITS = 40


class ByteBpe:
    """A byte-level BPE encoder from a ``tokenizers`` JSON file.

    The file's merges come in the order of their ids, which is all that the
    faster ``tiktoken`` encoder needs to give the same ids. Its pattern search
    gives up on runs of about a million white-space characters; ``tokenizers``
    itself encodes such texts.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken

        self.tokenizer_file = tokenizer_file
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        # Printable stand-ins for bytes: bytes that print stand for themselves, the others follow from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain}
        letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        #: Each ordinary token's bytes with its id.
        self.ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=special)

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """The ids of ``text``; ``special`` tells whether special tokens' names in it stand for these tokens."""
        try:
            ids = self.fast.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
        except ValueError:
            from tokenizers import Tokenizer

            whole = Tokenizer.from_file(self.tokenizer_file)
            whole.encode_special_tokens = not special
            ids = whole.encode(text, add_special_tokens=False).ids
        return np.asarray(ids, dtype="<u4")


class Packer:
    """Places pieces ``(doc_id, start, ids, doc_tokens)`` and yields full windows as lists of pieces."""

    def __init__(self, window: int, open_windows: int, least_cut: int):
        self.window, self.open_windows, self.least_cut = window, open_windows, least_cut
        self.open: list[list] = []  # [tokens used, pieces]

    def add(self, doc_id, ids: np.ndarray) -> Iterator[list]:
        total, start = len(ids), 0
        while total - start >= self.window:
            yield [(doc_id, start, ids[start:start + self.window], total)]
            start += self.window
        if start < total:
            yield from self._place(doc_id, start, ids[start:], total)

    def _place(self, doc_id, start: int, ids: np.ndarray, total: int) -> Iterator[list]:
        fitting = [w for w in self.open if w[0] + len(ids) <= self.window]
        if fitting:
            best = max(fitting, key=lambda w: w[0])
            best[0] += len(ids)
            best[1].append((doc_id, start, ids, total))
            if best[0] == self.window:
                self.open.remove(best)
                yield best[1]
            return
        if len(self.open) == self.open_windows:
            fullest = max(self.open, key=lambda w: w[0])
            self.open.remove(fullest)
            room = self.window - fullest[0]
            if room >= self.least_cut and len(ids) - room >= self.least_cut:
                fullest[1].append((doc_id, start, ids[:room], total))
                start, ids = start + room, ids[room:]
            yield fullest[1]
        self.open.append([len(ids), [(doc_id, start, ids, total)]])

    def finish(self) -> Iterator[list]:
        """Join the open windows end to end, cut full windows, then the rest at powers of two."""
        pieces = [p for _, held in sorted(self.open, key=lambda w: -w[0]) for p in held]
        left = sum(len(p[2]) for p in pieces)
        self.open = []
        while left:
            room = self.window if left >= self.window else 1 << (left.bit_length() - 1)
            left -= room
            out = []
            while room:
                doc_id, start, ids, total = pieces.pop(0)
                out.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    pieces.insert(0, (doc_id, start + room, ids[room:], total))
                room -= min(room, len(ids))
            yield out


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 1024, end_id: int = 0, open_windows: int = 64,
                   least_cut: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize every text, add ``end_id`` and pack all ids into windows of ``window`` (a power of two).

    A null or empty text is its end id alone; an empty table gives no rows. A
    long text is one row and needs memory for its ids. Repeated and null ids
    are documents of their own. Each id lies in exactly one piece; sequences hold
    ``window`` ids, less where padding is due, or a smaller power of two.
    ``tokenizer_file`` must be readable on every executor.

    Returns one row per piece: ``id_col``, ``start`` and ``length`` in the
    document's ids, ``doc_tokens`` (its number of ids), ``sequence_id``,
    ``offset`` in the sequence, and ``ids`` (little-endian unsigned 32-bit).
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = ByteBpe(tokenizer_file), Packer(window, open_windows, least_cut)
        sequence = TaskContext.get().partitionId() << SEQUENCE_BITS
        end = np.array([end_id], dtype="<u4")
        rows: list[tuple] = []
        id_arrow = None

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            types = [id_arrow, *[pa.int64()] * 5, pa.binary()]
            batch = pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(columns, types, strict=True)],
                ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            rows.clear()
            return batch

        def emit(windows: Iterator[list]) -> None:
            nonlocal sequence
            for pieces in windows:
                offset = 0
                for doc_id, start, ids, total in pieces:
                    rows.append((doc_id, start, len(ids), total, sequence, offset, ids.tobytes()))
                    offset += len(ids)
                sequence += 1

        for batch in batches:
            id_arrow = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                emit(packer.add(doc_id, np.concatenate([encoder.encode(text.as_py() or ""), end])))
                if len(rows) >= 4096:
                    yield flush()
        emit(packer.finish())
        if rows:
            yield flush()

    return docs.select(id_col, text_col).mapInArrow(pack, schema).withColumnRenamed("id", id_col)
