"""SentencePiece encoding that keeps each piece's place in the original text, and decoding.

A text is first normalised: at each place the longest prefix that the model's
compiled character map knows is replaced, and every resulting character
remembers the source character it came from. The vocabulary then cuts the
normal text into pieces, and their bounds are read back as byte offsets of the
original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLANK = "▁"  # stands for a space in pieces
BLOCK = 1 << 18  # characters or pieces handled at a time
WORD_END = re.compile(r"(?<=\w) ")


def character_map(compiled: bytes) -> dict[str, str]:
    """What each known character sequence turns into.

    ``compiled`` holds the size of a double-array trie, its 32-bit units, and
    the replacements, each ended by a zero byte. A unit's low byte is its
    label, bit 8 tells that a key ends there, and bits 9 to 31 lead to its
    children, whose places differ from that target by their labels.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64)
    replacements = compiled[4 + size:]
    targets = (units >> 10) << ((units & 512) >> 6)
    found, labels = {}, np.arange(1, 256)
    level = [(int(targets[0]), b"")]
    while level:
        at = np.array([target for target, _ in level])[:, None] ^ labels
        inside = at < len(units)
        at[~inside] = 0
        hit = inside & ((units[at] & 0x800000FF) == labels)
        after = []
        for row, column in zip(*np.nonzero(hit), strict=True):
            unit = at[row, column]
            key, target = level[row][1] + bytes([column + 1]), int(targets[unit] ^ unit)
            if units[unit] >> 8 & 1:
                start = int(units[target] & 0x7FFFFFFF)
                found[key.decode()] = replacements[start:replacements.index(b"\0", start)].decode()
            after.append((target, key))
        level = after
    return found


class Normaliser:
    """Turns a text into the form whose pieces the vocabulary holds, with each character's origin."""

    def __init__(self, spec):
        self.map = character_map(spec.precompiled_charsmap)
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.longest = max(map(len, self.map), default=0)
        if self.map:
            one = "".join(map(re.escape, sorted({k for k in self.map if len(k) == 1})))
            first = "".join(map(re.escape, sorted({k[0] for k in self.map if len(k) > 1})))
            second = "".join(map(re.escape, sorted({k[1] for k in self.map if len(k) > 1})))
            self.candidate = re.compile("|".join([f"[{one}]"] * bool(one) + [f"[{first}](?=[{second}])"] * bool(first)))

    def _replaced(self, text: str) -> tuple[str, np.ndarray]:
        """``text`` after the character map, and the source character of each character."""
        out, origins, done = [], [], 0
        while match := self.candidate.search(text, done):
            at = match.start()
            known = next((n for n in range(self.longest, 0, -1) if text[at:at + n] in self.map), 0)
            new = self.map[text[at:at + known]] if known else text[at]
            out += [text[done:at], new]
            origins += [np.arange(done, at), np.full(len(new), at)]
            done = at + max(known, 1)
        return "".join([*out, text[done:]]), np.concatenate([*origins, np.arange(done, len(text))])

    def __call__(self, text: str, first: bool = True) -> tuple[str, np.ndarray]:
        """The normal text, and the source character at which each of its characters, and its end, lies.

        ``first`` tells whether ``text`` is the start of a text or goes on with one.
        """
        normal, origin = self._replaced(text) if self.map else (text, np.arange(len(text)))
        end = len(text)
        if self.squeeze:
            inner = len(normal.rstrip(f" {BLANK}"))
            end = int(origin[inner]) if inner < len(normal) else end
            space = np.frombuffer(normal[:inner].encode("utf-32-le"), "<u4") == 32
            kept = ~(space & np.concatenate([[first], space])[:inner])
            normal, origin = "".join(compress(normal, kept)), origin[:inner][kept]
        if first and self.prefix and text and (normal or not self.squeeze):
            start = origin[:1] if self.squeeze else [0]
            normal, origin = " " + normal, np.concatenate([start, origin])
        return normal.replace(" ", BLANK), np.append(origin, end)


class PieceCoder:
    """Encodes texts to ids and byte bounds, and decodes ids, by a SentencePiece model file.

    Ids are those of the ``sentencepiece`` library. Models must be of the kind
    BPE with byte fallback, mark the start of words, and define no symbols of
    their own. Their pieces never go on from one word into the next, so a long
    text gives the same ids in blocks.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = spec.SentencePiece
        if spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback \
                or spec.trainer_spec.treat_whitespace_as_suffix or not spec.normalizer_spec.escape_whitespaces \
                or any(p.type == kinds.USER_DEFINED or BLANK in p.piece.lstrip(BLANK) for p in spec.pieces):
            raise ValueError("not a BPE model with byte fallback whose pieces stay within words")
        self.normalise = Normaliser(spec.normalizer_spec)
        self.library = SentencePieceProcessor(model_proto=model)
        plain = spec.normalizer_spec
        plain.precompiled_charsmap = b""
        plain.add_dummy_prefix = plain.remove_extra_whitespaces = plain.escape_whitespaces = False
        self.plain = SentencePieceProcessor(model_proto=spec.SerializeToString())  # takes normal text as it is
        #: Each piece's bytes, with a space for each blank.
        self.bytes = [bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE else p.piece.replace(BLANK, " ").encode()
                      for p in spec.pieces]
        self.normal_size = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in spec.pieces])
        self.starts_word = np.array([p.piece.startswith(BLANK) for p in spec.pieces])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and one byte offset more than ids: piece i comes from the bytes between offsets i and i + 1.

        Long texts are worked through in blocks that end where a word does.
        """
        ids, bounds, start, byte = [], [], 0, 0
        while start < len(text):
            end = WORD_END.search(text, start + BLOCK) if len(text) - start > BLOCK else None
            block = text[start:end.start() if end else len(text)]
            normal, origin = self.normalise(block, first=not start)
            found = self.plain.encode_as_numpy(normal).astype(np.int32)
            source = np.frombuffer(block.encode(), np.uint8)
            places = np.append(np.flatnonzero((source & 0xC0) != 0x80), len(source))
            letter = np.cumsum((np.frombuffer(normal.encode(), np.uint8) & 0xC0) != 0x80) - 1
            at = np.cumsum(self.normal_size[found]) - self.normal_size[found]
            ids.append(found)
            bounds.append(places[origin[letter[at]]] + byte)
            start, byte, last = start + len(block), byte + len(source), places[origin[-1]] + byte
        if not ids:
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        return np.concatenate(ids), np.append(np.concatenate(bounds), last)

    def decode(self, ids: np.ndarray) -> str:
        """The text that the library makes of ``ids``, in blocks that end where a word does."""
        heads = np.flatnonzero(self.starts_word[ids]) if len(ids) > BLOCK else np.zeros(0, int)
        cuts = [0]
        while (after := np.searchsorted(heads, cuts[-1] + BLOCK)) < len(heads):
            cuts.append(int(heads[after]))
        blocks = [ids[a:b].tolist() for a, b in zip(cuts, [*cuts[1:], len(ids)], strict=True)]
        return "".join([self.library.decode(blocks[0]), *map(self.plain.decode, blocks[1:])])


def load_coder(model_file: str) -> PieceCoder:
    with open(model_file, "rb") as f:
        return PieceCoder(f.read())


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """An Arrow column with one list for each array."""
    bounds = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat, type=kind))


def runs(sizes: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of about ``most`` in total size, or one larger row."""
    sizes = sizes.fill_null(0).to_numpy()
    total, first = np.cumsum(sizes, dtype=np.int64), 0
    while first < len(sizes):
        before = total[first - 1] if first else 0
        until = max(first + 1, int(np.searchsorted(total, before + most, "right")))
        yield first, until
        first = until


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every whole text as piece ids with their places.

    Returns ``id_col``, ``ids``, and ``bounds``, which has one entry more than
    ``ids``: piece i comes from the text's UTF-8 bytes from bounds[i] to just
    before bounds[i + 1]. Of a character that takes several byte pieces, the last one
    has the bytes. Null and empty texts have no ids. Repeated and null ids of
    documents are rows of their own, and an empty table gives none.
    ``model_file`` must be readable on every executor. Long texts need memory
    in proportion to their length, since they are one row.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_coder(model_file)
        for batch in batches:
            for a, b in runs(pc.binary_length(batch.column(1))):
                done = [coder.encode(text.as_py() or "") for text in batch.column(1)[a:b]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], lists([ids for ids, _ in done], pa.int32()),
                     lists([places for _, places in done], pa.int64())], ["id", "ids", "bounds"])

    return docs.select(id_col, text_col).mapInArrow(encode, f"id {id_type}, ids array<int>, bounds array<long>") \
        .withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded``: the text that each row's ids stand for, empty where they are null.

    A column ``decoded`` that ``encoded`` already has is replaced.
    """
    kept = encoded.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_coder(model_file)
        for batch in batches:
            ids = batch.column(ids_col)
            for a, b in runs(ids.value_lengths()):
                texts = [coder.decode(np.asarray(row.values, np.int32)) if row.is_valid else "" for row in ids[a:b]]
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, pa.array(texts, pa.string())],
                                                 [*batch.schema.names, "decoded"])

    return kept.mapInArrow(decode, f"{fields}, decoded string")
