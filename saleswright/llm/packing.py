"""Packing documents into fixed-length training sequences."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from saleswright.llm.subwords import encoder, read_definition

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
#: Fewer words than an encoder remembers by itself, since pieces wait in memory beside them.
WORDS_REMEMBERED = 400_000
_SCHEMA = pa.schema(
    [(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())]
)


@lru_cache
def piece_lengths(capacity: int) -> list[tuple[int, ...]]:
    """How to cut each length up to ``capacity`` into the fewest class lengths.

    A class holds pieces of length ``capacity // j``, ``j`` to a sequence. Of
    these only classes that fill a sequence to within 1/256 are used.
    """
    classes = sorted({capacity // j for j in range(1, capacity + 1)}, reverse=True)
    classes = [c for c in classes if capacity % c <= capacity // 256]
    fewest, last = [0] + [capacity + 1] * capacity, [0] * (capacity + 1)
    for length in range(1, capacity + 1):
        for c in classes:
            if c <= length and fewest[length - c] + 1 < fewest[length]:
                fewest[length], last[length] = fewest[length - c] + 1, c
    cuts: list[tuple[int, ...]] = [()]
    for length in range(1, capacity + 1):
        cuts.append((last[length], *cuts[length - last[length]]))
    return cuts


class SequenceFiller:
    """Fill sequences of one worker, class by class.

    Every class collects its own pieces and closes a sequence at its fixed
    count. What is left at the end is laid end to end and cut into full
    sequences; the last rest is cut at powers of two, which need no padding.
    """

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next = capacity, first_sequence
        self.cuts = piece_lengths(capacity)
        self.waiting: dict[int, list] = {}
        self.rows: list[tuple] = []
        self.held = 0

    def _close(self, pieces: list) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, len(ids) // 4, doc_tokens, self.next, offset, ids))
            offset += len(ids) // 4
        self.next += 1
        self.held += offset

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        full = total // self.capacity
        for length in (self.capacity,) * full + self.cuts[total % self.capacity]:
            piece = (doc_id, start, ids[4 * start : 4 * (start + length)], total)
            group = self.waiting.setdefault(length, [])
            group.append(piece)
            if len(group) == self.capacity // length:
                self._close(group)
                self.waiting[length] = []
            start += length

    def finish(self) -> None:
        rest = [piece for length in sorted(self.waiting, reverse=True) for piece in self.waiting[length]]
        left = sum(len(piece[2]) // 4 for piece in rest)
        while left:
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= room
            pieces = []
            while room:
                doc_id, start, ids, doc_tokens = rest.pop(0)
                pieces.append((doc_id, start, ids[: 4 * room], doc_tokens))
                if len(ids) > 4 * room:
                    rest.insert(0, (doc_id, start + room, ids[4 * room :], doc_tokens))
                room -= len(pieces[-1][2]) // 4
            self._close(pieces)

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * len(_SCHEMA)
        self.rows, self.held = [], 0
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack every document's token ids into sequences of ``capacity``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per piece: the document, where the piece starts in it, its length,
    the document's tokens, the sequence, the offset there and the ids as
    little-endian unsigned 32-bit integers.

    Each task packs its own documents, so no row is shuffled. A document is
    cut into few pieces of reciprocal-capacity lengths. Null and empty texts
    are the end id alone. Rows with null or repeated ids are packed as
    documents of their own. An empty table gives no rows.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches):
        # What earlier steps left in a worker that is used again.
        pa.default_memory_pool().release_unused()
        encode = encoder(definition.value, WORDS_REMEMBERED).encode
        filler = SequenceFiller(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                filler.add(doc_id, encode(text.as_py()) + end)
                if filler.held > 1_000_000:
                    yield filler.take()
        filler.finish()
        yield filler.take()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
