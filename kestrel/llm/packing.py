"""Hierarchical packing of documents into token sequences of several lengths.

Documents are tokenised, routed to the smallest context size that holds them,
and packed per size.  The gap that a document leaves in a long window is filled
with documents of shorter tiers, the last of which is cut to fit, so windows are
full.  Full windows of one size are dealt into step groups of equal token count
and near-equal attention cost.

Each task packs its own rows as they stream by: nothing is shuffled, memory is
bounded by the pools below, and at most one window per task is padded.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import text_chunks
from kestrel.operators.images import ship_package

CONTEXT_SIZES = (2048, 1024, 512, 256)
END_OF_TEXT = 1
# Waiting documents per tier before its windows are filled, and step groups
# balanced against each other at a time.
WAITING = 64
GROUPS = 8
SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long, context_size int, step_group long")
# The marker that byte-level vocabularies keep for the end of a text; it has the
# id after the last ordinary one.
END_MARK = "<|endoftext|>"
# How byte-level BPE cuts a text into pieces before merging, but for white space:
# the last character of a longer run belongs to the next piece.  The look-ahead
# which that takes makes the search slow, so it is kept for texts with such runs.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
SPACES = re.compile(r"\s\s")


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    ``ranks`` has a byte-level BPE vocabulary, one base64 token and its id a
    line.  The ids are those that the ``tokenizers`` library gives for the same
    vocabulary; this way they are found about six times faster.
    """

    def __init__(self, ranks: bytes, end: int = END_OF_TEXT):
        import tiktoken

        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        coding = [tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=tokens,
                                    special_tokens={END_MARK: len(tokens)})
                  for name, pattern in (("single", PIECES + r"|\s+"), ("any", PIECES + r"|\s+(?!\S)|\s+"))]
        self.single, self.any = coding
        self.end = np.array([end], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        coding = self.any if SPACES.search(text) else self.single
        return coding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes() + self.end


class Piece:
    """Tokens ``start`` to ``start + length`` of one document."""

    __slots__ = ("doc", "start", "ids", "total")

    def __init__(self, doc, start: int, ids: bytes, total: int):
        self.doc, self.start, self.ids, self.total = doc, start, ids, total

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc, self.start, self.ids[:4 * n], self.total),
                Piece(self.doc, self.start + n, self.ids[4 * n:], self.total))


class Packer:
    """Packs documents given one by one; :attr:`done` collects finished rows."""

    def __init__(self, sizes: tuple[int, ...], first_id: int, waiting: int = WAITING, groups: int = GROUPS):
        self.sizes = sorted(sizes, reverse=True)
        self.waiting: dict[int, list[Piece]] = {s: [] for s in self.sizes}
        self.full: dict[int, list[list[Piece]]] = {s: [] for s in self.sizes}
        self.limit, self.groups = waiting, groups
        self.next_sequence = self.next_group = first_id
        self.done: list[tuple] = []

    def add(self, doc, ids: bytes) -> None:
        rest = Piece(doc, 0, ids, len(ids) // 4)
        longest = self.sizes[0]
        while len(rest) >= longest:
            window, rest = rest.cut(longest)
            self._finish(longest, [window])
        self._route(rest)

    def _route(self, piece: Piece) -> None:
        if len(piece):
            home = min(s for s in self.sizes if s >= len(piece))
            self.waiting[home].append(piece)
            if len(self.waiting[home]) >= self.limit:
                self._fill(home)

    def _fill(self, size: int) -> None:
        """Pack half of a tier's waiting documents, so that some stay for longer windows."""
        for _ in range(self.limit // 2):
            if self.waiting[size]:
                self._finish(size, self._window(size, self.waiting[size].pop()))

    def _window(self, size: int, first: Piece) -> list[Piece]:
        window, gap = [first], size - len(first)
        for tier in [s for s in self.sizes if s <= size]:
            pool = self.waiting[tier]
            while pool and len(pool[-1]) <= gap:
                window.append(pool.pop())
                gap -= len(window[-1])
        for tier in reversed(self.sizes):
            while gap and self.waiting[tier]:
                piece = self.waiting[tier].pop()
                head, tail = piece.cut(min(gap, len(piece)))
                window.append(head)
                gap -= len(head)
                if len(tail):
                    self.waiting[min(s for s in self.sizes if s >= len(tail))].append(tail)
        return window

    def _finish(self, size: int, window: list[Piece]) -> None:
        self.full[size].append(window)
        if len(self.full[size]) == self.groups * (self.sizes[0] // size):
            self._deal(size)

    def _deal(self, size: int) -> None:
        """Deal windows to step groups, costliest first, forth and back."""
        per_group = self.sizes[0] // size
        windows, self.full[size] = self.full[size], []
        windows.sort(key=lambda w: -sum(len(p) ** 2 for p in w))
        n = -(-len(windows) // per_group)
        for i, window in enumerate(windows):
            turn, k = divmod(i, n)
            self._emit(size, window, self.next_group + (k if turn % 2 == 0 else n - 1 - k))
        self.next_group += n

    def _emit(self, size: int, window: list[Piece], group: int) -> None:
        offset = 0
        for p in window:
            self.done.append((p.doc, p.start, len(p), p.ids, p.total, self.next_sequence, offset, size, group))
            offset += len(p)
        self.next_sequence += 1

    def close(self) -> None:
        """Pack what waits into the longest windows it fills; pad only the last one."""
        left = sum(len(p) for pool in self.waiting.values() for p in pool)
        while left:
            size = max((s for s in self.sizes if s <= left), default=self.sizes[0])
            pool = next(self.waiting[s] for s in self.sizes if self.waiting[s])
            head, tail = pool.pop().cut(size)
            if len(tail):
                self.waiting[min(s for s in self.sizes if s >= len(tail))].append(tail)
            window = self._window(size, head)
            self._finish(size, window)
            left -= sum(map(len, window))
        for size in self.sizes:
            if self.full[size]:
                self._deal(size)


def pack_documents(docs: DataFrame, ranks_path: str, context_sizes: tuple[int, ...] = CONTEXT_SIZES,
                   doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most the largest context size.

    One row per piece of a document: ``doc_id``, ``start`` and ``length`` in
    tokens, ``ids`` (little-endian unsigned 32-bit), the document's
    ``doc_tokens``, the ``sequence_id`` and the ``offset`` there, the sequence's
    ``context_size`` and its ``step_group``.  A sequence is exactly as long as
    its context size, but for the last one of each task, which is shorter.

    A NULL or empty text is a document of the end token alone; repeated rows are
    packed each; an empty table gives no rows.  Other columns are ignored.
    ``ranks_path`` is a vocabulary file (see :class:`Encoder`) that the
    driver can read; it is sent to the workers.
    """
    ship_package(docs.sparkSession)
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    names = [part.split()[0] for part in SCHEMA.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        packer = Packer(context_sizes, TaskContext.get().partitionId() << 40)
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(),
                 pa.int32(), pa.int64()]

        def rows() -> pa.RecordBatch:
            columns = zip(*packer.done) if packer.done else [[] for _ in names]
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
            packer.done.clear()
            return out

        for ids, texts in text_chunks(batches):
            for key, value in zip(ids, texts):
                packer.add(key, encoder.encode((value or b"").decode("utf-8", "replace")))
            yield rows()
        packer.close()
        yield rows()

    source = docs.select(F.col(doc).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return source.mapInArrow(pack, SCHEMA)
