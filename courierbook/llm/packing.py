"""Pack tokenised documents into training sequences under several limits at once.

A sequence may hold so many tokens, so many segments (pieces of documents) and so
many tokens that count in the loss. Each task keeps a pool of waiting pieces. The
next piece of a sequence is the one whose needs, as shares of the three limits,
have the largest dot product with what is left of them; it fills the scarcest
room with the piece that uses most of it. When none fits whole, the best one is
cut and its rest goes on waiting, so sequences are full except where segments or
loss tokens run out first. However many short pieces wait, no sequence is closed
before they reach one of its limits.

A sequence that can't be full, because another limit was met or because a task has
nothing left, ends at a power of two tokens, where no padding is needed either.

A document is its token ids followed by one end id. With a ``prompt`` column the
prompt's tokens come first and don't count in the loss. A null text or prompt is
empty; a document without any tokens still has its end id. Repeated rows are packed once each.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from courierbook.llm.common import read_table, slices
from courierbook.llm.word_tokenizer import word_tokenizer

END_ID = 2
PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, loss_tokens bigint")


@dataclass(frozen=True)
class Limits:
    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096


class Packer:
    """Packs a stream of documents; ``pool`` documents wait at a time, or more if they are too short for a sequence."""

    def __init__(self, limits: Limits, first_sequence: int = 0, pool: int = 256):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.float64)
        self.needs = np.zeros((2 * pool, 3))  # tokens, segments and loss tokens of each waiting piece
        self.waiting: list[tuple] = []  # document and its length, its ids up to the piece's end, the piece's start, the loss's start
        self.pool, self.tokens, self.sequence = pool, 0, first_sequence
        self.placed: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray, loss_from: int) -> None:
        self._wait(((doc_id, len(ids)), ids, 0, loss_from))
        self.tokens += len(ids)
        while (len(self.waiting) >= self.pool or self.tokens >= self.pool * self.limits[0]) and self._reaches_a_limit():
            self._fill(int(self.limits[0]))

    def finish(self) -> None:
        while self.waiting:
            self._fill(min(int(self.limits[0]), 1 << self.tokens.bit_length() - 1))

    def _reaches_a_limit(self) -> bool:
        return bool((self.needs[:len(self.waiting)].sum(axis=0) >= self.limits).any())

    def _wait(self, piece: tuple) -> None:
        _, ids, start, loss_from = piece
        if len(self.waiting) == len(self.needs):
            self.needs = np.concatenate([self.needs, np.zeros_like(self.needs)])
        self.needs[len(self.waiting)] = len(ids) - start, 1, len(ids) - max(start, loss_from)
        self.waiting.append(piece)

    def _take(self, i: int) -> tuple:
        piece, last = self.waiting[i], self.waiting.pop()
        if i < len(self.waiting):
            self.waiting[i], self.needs[i] = last, self.needs[len(self.waiting)]
        return piece

    def _fill(self, tokens: int) -> None:
        """Close one sequence of ``tokens`` tokens; if another limit is met first, of the next lower power of two."""
        left, offset = np.array([tokens, *self.limits[1:]]), 0
        chosen: list[tuple] = []
        while self.waiting and left.min() >= 1:
            needs = self.needs[:len(self.waiting)]
            worth = (needs / self.limits) @ (left / self.limits)
            fits = (needs <= left).all(axis=1)
            best = int(np.argmax(np.where(fits, worth, -1) if fits.any() else worth))
            document, ids, start, loss_from = self._take(best)
            end = len(ids) if fits[best] else int(min(start + left[0], max(start, loss_from) + left[2]))
            chosen.append((document, ids, start, end, loss_from))
            left -= end - start, 1, max(0, end - max(start, loss_from))
            offset += end - start
            if end < len(ids):
                self._wait((document, ids, end, loss_from))
        if offset < tokens:
            self._give_back(chosen, offset - (1 << offset.bit_length() - 1))
        offset = 0
        for (doc_id, total), ids, start, end, loss_from in chosen:
            loss = max(0, end - max(start, loss_from))
            self.placed.append((doc_id, start, ids[start:end], total, self.sequence, offset, loss))
            offset += end - start
        self.tokens -= offset
        self.sequence += 1

    def _give_back(self, chosen: list[tuple], tokens: int) -> None:
        """Let the last ``tokens`` tokens of a sequence wait again, whole pieces or the end of one."""
        while tokens:
            document, ids, start, end, loss_from = chosen.pop()
            cut = max(start, end - tokens)
            self._wait((document, ids[:end], cut, loss_from))
            tokens -= end - cut
            if cut > start:
                chosen.append((document, ids, start, cut, loss_from))


def pack_documents(documents: DataFrame, tokenizer: str, limits: Limits = Limits(), with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: where it comes from and its place in a sequence.

    ``tokenizer`` is the path of a tokenizer file on every machine. ``ids`` holds
    the piece's token ids unless ``with_ids`` is False. Documents are packed
    where they are read, without a shuffle.
    """
    columns = ["doc_id", "text", *(c for c in documents.columns if c == "prompt")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer).encode
        packer = Packer(limits, first_sequence=TaskContext.get().partitionId() << 32)
        end = np.array([END_ID], dtype=np.uint32)
        for batch in batches:
            for part in slices(batch):
                rows = part.to_pydict()
                prompts = rows.get("prompt") or [None] * part.num_rows
                for doc_id, text, prompt in zip(rows["doc_id"], rows["text"], prompts):
                    before = encode(prompt or "")
                    packer.add(doc_id, np.concatenate([before, encode(text or ""), end]), len(before))
                yield _batch(packer, with_ids)
        packer.finish()
        yield _batch(packer, with_ids)

    return documents.select(*columns).mapInArrow(run, PIECES + ", ids array<int>" * with_ids)


def _batch(packer: Packer, with_ids: bool) -> pa.RecordBatch:
    placed, packer.placed = packer.placed, []
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "loss_tokens"]
    rows = [(doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, sequence, offset, loss)
            for doc_id, start, ids, total, sequence, offset, loss in placed]
    columns = [pa.array(c, type=pa.int64()) for c in (zip(*rows) if rows else [[]] * len(names))]
    if with_ids:
        ends = np.cumsum([0, *(len(p[2]) for p in placed)])
        ids = np.concatenate([p[2] for p in placed]) if placed else np.array([])
        columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32))))
        names = [*names, "ids"]
    return pa.RecordBatch.from_arrays(columns, names=names)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), default_tokenizer(), with_ids=False).drop("loss_tokens")
