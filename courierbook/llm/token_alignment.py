"""Where the tokens of two tokenizers end together, and which of them overlap.

Both tokenizers cut the same bytes, so each gives a rising list of end offsets.
The shorter list drives a galloping search in the longer one: from the last
place found, steps double until they pass the wanted end, then the place is
found by halving. Ends found in both lists cut the tokens into groups. The places
of two successive ends in the longer list enclose the tokens that overlap the
token between them.

Neither tokenizer joins a space to the characters before it, so texts are first
cut before each single space, and equal pieces in a task's batch are tokenised and
aligned once. A tokenizer file with tokens across such places gets whole texts.

The byte-level tokenizer gets a space before the text, as the other adds one. A
text that is null or empty, or that either of them can't give back byte by byte,
has no tokens.
"""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_left
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from courierbook.llm.common import map_rows, read_table, runs, stage

#: Fewer id pairs than this are sent to all executors: those that hold more than 1 / MOST_FREQUENT of all links.
MOST_FREQUENT = 500_000
#: A place before a single space, where both tokenizers start a new token.
BEFORE_SPACE = re.compile(r"(?<=\S) (?=\S)")
IRREGULAR = re.compile(r"\s\s")
#: The pattern by which a byte-level vocabulary of this kind cuts texts before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer pieces go to the tokenizer whose time doesn't grow with the square of their length.
LONG = 1000


def gallop(shorter: list[int], longer: list[int]) -> list[int]:
    """For each end in ``shorter`` the place in ``longer`` of the first end that is not before it.

    Both lists rise and have the same last end.
    """
    places, at, last = [], 0, len(longer) - 1
    for end in shorter:
        if longer[at] < end:
            step = 1
            while at + step < last and longer[at + step] < end:
                step *= 2
            at = at + 1 if step == 1 else bisect_left(longer, end, at + step // 2 + 1, min(at + step, last))
        places.append(at)
    return places


def byte_signs() -> dict[str, int]:
    """The sign that a byte-level vocabulary writes for each byte: printable Latin-1 itself, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level BPE file (``a``) and a sentence piece model (``b``), with the bytes of all their tokens."""

    def __init__(self, a: str, b: str):
        self.whole_a, self.b = Tokenizer.from_file(a), SentencePieceProcessor(model_file=b)
        self.whole_a.encode_special_tokens = True
        signs, self.a_bytes = byte_signs(), [b""] * self.whole_a.get_vocab_size()
        special = set(self.whole_a.get_added_tokens_decoder())
        for token, i in self.whole_a.get_vocab().items():
            self.a_bytes[i] = bytes(signs[c] for c in token)
        # Ids rise in the order of merging, so they serve as ranks for a faster encoder of short pieces.
        ranks = {token: i for i, token in enumerate(self.a_bytes) if i not in special}
        self.a = Encoding("a", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("\u2581", " ").encode()
                        for i, p in enumerate(pieces)]
        self.independent = not any(re.search("[^\u2581]\u2581", p) for p in pieces)

    def pieces(self, text: str | None) -> list[str]:
        """A text cut where the tokenizers certainly start anew, without the space that belongs before each piece."""
        if not text:
            return []
        if not self.independent:
            return [text]
        # Without other white space beside a space, all spaces are such places.
        regular = not (text[0].isspace() or text[-1].isspace() or IRREGULAR.search(text))
        return text.split(" ") if regular else BEFORE_SPACE.split(text)

    def encode_a(self, pieces: list[str]) -> list[int]:
        """The tokens of all pieces, each after a space, one after another."""
        ids, short = [], []
        for piece in [*pieces, None]:
            if short and (piece is None or len(piece) > LONG or len(short) == 100):
                ids += self.a.encode_ordinary(" " + " ".join(short))
                short = []
            if piece is not None and len(piece) > LONG:
                ids += self.whole_a.encode(" " + piece, add_special_tokens=False).ids
            elif piece is not None:
                short.append(piece)
        return ids


class AlignedPieces:
    """The tokens, groups and links of different pieces of text; ``valid`` tells which pieces have any."""

    def __init__(self, pair: TokenizerPair, pieces: list[str]):
        b = pair.b.encode(pieces, num_threads=1)
        texts = [f" {p}".encode() for p in pieces]
        self.valid = np.ones(len(pieces), dtype=bool)
        if b"".join([pair.b_bytes[t] for ids in b for t in ids]) != b"".join(texts):
            self.valid = np.array([b"".join([pair.b_bytes[t] for t in ids]) == text for ids, text in zip(b, texts)])
            pieces, b, texts = ([x for x, ok in zip(own, self.valid) if ok] for own in (pieces, b, texts))
        a = pair.encode_a(pieces)
        if b"".join([pair.a_bytes[t] for t in a]) != b"".join(texts):
            raise ValueError("the byte-level tokenizer doesn't give back its input")
        b = list(chain.from_iterable(b))
        a_ends = np.cumsum([len(pair.a_bytes[t]) for t in a], dtype=np.int64)
        b_ends = np.cumsum([len(pair.b_bytes[t]) for t in b], dtype=np.int64)
        a_shorter = len(a) <= len(b)
        shorter, longer = (a_ends, b_ends) if a_shorter else (b_ends, a_ends)

        places = np.array(gallop(shorter.tolist(), longer.tolist()), dtype=np.int64)
        common = longer[places] == shorter
        first = np.r_[0, (places + common)[:-1]][:len(places)]
        overlapped = places - first + 1
        ids = np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
        own, other = np.repeat(np.arange(len(shorter)), overlapped), runs(first, overlapped)
        a_at, b_at = (own, other) if a_shorter else (other, own)
        self.links = ids[0][a_at] * len(pair.b_bytes) + ids[1][b_at]

        # Each piece ends where a token of either kind does; one without tokens ends where the piece before it does.
        lengths = np.zeros(len(self.valid), dtype=np.int64)
        lengths[self.valid] = [len(t) for t in texts]
        piece_ends = np.cumsum(lengths)
        self.n_a, self.n_b = (np.diff(np.searchsorted(ends, piece_ends, side="right"), prepend=0) for ends in (a_ends, b_ends))
        tokens = np.r_[0, np.searchsorted(shorter, piece_ends, side="right")]
        self.link_starts = np.r_[0, np.cumsum(overlapped)][tokens]
        self.n_links = np.diff(self.link_starts)
        group_starts = np.r_[0, np.cumsum(common)][tokens]
        self.n_groups = np.diff(group_starts)
        ends = np.flatnonzero(common) + 1, places[common] + 1
        a_cuts, b_cuts = ([0, *e.tolist()] for e in (ends if a_shorter else ends[::-1]))
        a, b = list(map(str, a)), list(map(str, b))
        groups = [f"{a[i]}|{b[k]}" if j - i == m - k == 1 else f"{','.join(a[i:j])}|{','.join(b[k:m])}"
                  for i, j, k, m in zip(a_cuts, a_cuts[1:], b_cuts, b_cuts[1:])]
        self.groups = [";".join(groups[i:j]) for i, j in zip(group_starts.tolist(), group_starts[1:].tolist())]


@lru_cache(maxsize=1)
def tokenizer_pair(a: str, b: str) -> TokenizerPair:
    return TokenizerPair(a, b)


def align_tokens(documents: DataFrame, a: str, b: str, with_groups: bool = True) -> DataFrame:
    """Each document's tokens under ``a`` and ``b``: their numbers, groups and links.

    ``links`` holds the different linked id pairs, as id of ``a`` times the size
    of ``b``'s vocabulary plus id of ``b``, and ``times`` how often each occurs.
    ``groups`` lists the ids of each group as text (``a1,a2|b1;a3|b2``), unless
    ``with_groups`` is False; ``groups_sha256`` is its hash, or empty.
    """
    pair = tokenizer_pair(a, b)
    link = "int" if len(pair.a_bytes) * len(pair.b_bytes) < 1 << 31 else "bigint"
    schema = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
              f"links array<{link}>, times array<int>" + ", groups string" * with_groups)

    def prepare():
        pair = tokenizer_pair(a, b)

        def align(rows):
            numbers: dict[str, int] = {}
            texts = [[numbers.setdefault(p, len(numbers)) for p in pair.pieces(t)] for t in rows["text"]]
            aligned = AlignedPieces(pair, list(numbers))
            return list(zip(*(_together(aligned, own, with_groups) for own in texts)))
        return align

    return map_rows(documents, prepare, schema, keep=[c for c in documents.columns if c != "text"])


def _together(aligned: AlignedPieces, pieces: list[int], with_groups: bool) -> tuple:
    own = np.array(pieces, dtype=np.int64)
    if not pieces or not aligned.valid[own].all():
        return 0, 0, 0, 0, "", [], [], *[""] * with_groups
    links, times = np.unique(aligned.links[runs(aligned.link_starts[own], aligned.n_links[own])], return_counts=True)
    groups = ";".join([aligned.groups[i] for i in pieces])
    totals = [int(n[own].sum()) for n in (aligned.n_a, aligned.n_b, aligned.n_groups, aligned.n_links)]
    return *totals, hashlib.sha256(groups.encode()).hexdigest(), links, times, *[groups] * with_groups


def compare_with_corpus(aligned: DataFrame, b_size: int, most_frequent: int = MOST_FREQUENT) -> DataFrame:
    """Add how usual each document's links are in the whole corpus; needs a unique column ``row``.

    ``count_sum`` adds up, over the document's links, how many links of the
    corpus hold the same id pair. ``n_best`` counts the links whose pair is as
    frequent as any pair with that id of ``b``.

    Few pairs hold most links. Those with more than 1 / ``most_frequent`` of all
    links, which are fewer than ``most_frequent``, are looked up where the
    documents are; only links of the other pairs are shuffled.
    """
    links = aligned.select("row", F.explode(F.arrays_zip(F.col("links").alias("link"), F.col("times").alias("n"))).alias("l"))
    links = links.select("row", "l.link", "l.n")
    counts = stage(links.groupBy("link").agg(F.sum("n").alias("count")), "link-counts")
    b_id = (F.col("link") % b_size).alias("b_id")
    highest = counts.groupBy(b_id).agg(F.max("count").alias("highest"))
    counts = counts.join(F.broadcast(highest), b_id == F.col("b_id")).select(
        "link", "count", (F.col("count") == F.col("highest")).alias("best"))
    total = counts.agg(F.sum("count")).first()[0] or 0
    is_frequent = F.col("count") > total / most_frequent
    frequent = F.broadcast(stage(counts.where(is_frequent), "frequent-links"))
    found = [links.join(frequent, "link"),
             links.join(frequent, "link", "left_anti").join(counts.where(~is_frequent), "link")]
    sums = [f.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                 F.sum(F.col("n") * F.col("count")).alias("count_sum")) for f in found]
    sums = sums[0].unionAll(sums[1]).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("links", "times").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])


def document_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers match in each document, and how usual these matches are."""
    a, b = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    aligned = stage(align_tokens(documents, a, b, with_groups=False), "aligned")
    return compare_with_corpus(aligned, len(tokenizer_pair(a, b).b_bytes)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
