"""Training sequences packed by vector best fit.

A sequence has room for tokens, documents and attention cost (the sum of squared lengths).
Pieces are placed longest first, each into the open sequence that fits under every capacity
and scores best: by default the one whose remaining room has the smallest weighted norm.

Texts are tokenised in parallel. Pieces are dealt by hash into shards of a fixed size, and each
shard is packed on its own, which costs at most a few unfilled sequences a shard.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from taxilake.llm.arrays import SPACE, flat, ranges, release_memory, slices, span_hashes
from taxilake.llm.scratch import Scratch
from taxilake.llm.streams import sorted_groups

#: Pieces that one task packs together.
SHARD_PIECES = 20_000
#: Text bytes that are tokenised at once.
SLICE = 1_000_000
#: The id that ends a document.
END = 0
#: White space beyond ASCII; a text that holds any is tokenised as one run.
_WIDE_SPACE = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: How the vocabulary splits text before it merges bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds at most, and how much each kind of room weighs in choosing one."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.02, 0.02)
    by: str = "norm"


class WordTokenizer:
    """Byte-level BPE ids of whole texts; each distinct word of a batch is encoded once.

    The split pattern never joins text across a white space that follows another character,
    so the ids of the runs between such places, end to end, are the text's ids. The vocabulary
    is read from a ``tokenizers`` file and applied by ``tiktoken``, which gives the same ids
    several times faster where merges are ranked by id; other files are refused.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        vocabulary, added = model["model"]["vocab"], {token["content"] for token in model["added_tokens"]}
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["model"]["merges"]]
        if model["pre_tokenizer"]["type"] != "ByteLevel" or model["pre_tokenizer"]["add_prefix_space"] or merged != sorted(merged):
            raise ValueError(f"{path} is not a byte-level vocabulary with merges in the order of their ids")
        # The file writes bytes that do not print as characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte[c] for c in token): id_ for token, id_ in vocabulary.items() if token not in added}
        self.encoding = tiktoken.Encoding("file", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.feed = ranks[b"\n"]
        self.added, self.path = added, path

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's begin.

        Texts that hold one of the file's added tokens, such as an end mark, go to ``tokenizers``.
        """
        marked = np.zeros(len(texts), bool)
        for token in self.added:
            marked |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        ids, bounds = self._encode_words(texts)
        if not marked.any():
            return ids, bounds
        # Few texts hold a mark, so the library's tokenizer is not kept in memory.
        library, parts = Tokenizer.from_file(self.path), np.split(ids, bounds[1:-1])
        for row in np.flatnonzero(marked).tolist():
            parts[row] = np.array(library.encode(texts[row].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flat(texts)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        space = SPACE[data]
        cut = np.zeros(len(data), bool)
        cut[1:] = space[1:] & ~space[:-1]
        wide = pc.fill_null(pc.match_substring_regex(texts, _WIDE_SPACE), False).to_numpy(zero_copy_only=False)
        for row in np.flatnonzero(wide):
            cut[offsets[row] : offsets[row + 1]] = False
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        _, where, back = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        first, last = starts[where], ends[where]
        spaces = np.concatenate([[0], np.cumsum(space)])
        lone = (spaces[last] - spaces[first]) == (data[first] == 32)
        plain = lone & (last - first > 1) & ~wide[np.searchsorted(offsets, first, "right") - 1]
        # Plain words are encoded as lines of one text; the ids between line feeds are theirs.
        size = last[plain] - first[plain] + 1
        lines = np.append(data, np.uint8(10))[ranges(first[plain], size)]
        lines[np.cumsum(size) - 1] = 10
        ids = self.encoding.encode_to_numpy(lines.tobytes().decode(), disallowed_special=())
        feeds = np.flatnonzero(ids == self.feed)
        raw = data.tobytes()
        others = [self.encoding.encode_ordinary(raw[a:b].decode()) for a, b in zip(first[~plain].tolist(), last[~plain].tolist())]
        begins, sizes = np.empty(len(where), np.int64), np.empty(len(where), np.int64)
        begins[plain] = np.concatenate([[0], feeds + 1])[:-1]
        sizes[plain] = feeds - begins[plain]
        sizes[~plain] = np.fromiter(map(len, others), np.int64, len(others))
        begins[~plain] = len(ids) + np.cumsum(sizes[~plain]) - sizes[~plain]
        ids = np.concatenate([ids, np.fromiter(chain.from_iterable(others), np.uint32)])
        counts = sizes[back]
        bounds = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]
        return ids[ranges(begins[back], counts)], bounds


@cache
def load_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _cut(path: str, size: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(path)
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                flat_ids, bounds = tokenizer.encode(part.column("text"))
                rows = []
                for doc, a, b in zip(part.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    ids = np.append(flat_ids[a:b], np.uint32(END))
                    start, stop = 0, len(ids) % size or size
                    for piece in range(-(-len(ids) // size)):
                        own = ids[start:stop].tobytes()
                        rows.append((doc, piece, start, stop - start, zlib.crc32(own), own))
                        start, stop = stop, stop + size
                columns = list(zip(*rows))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][: 5 + with_ids]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names[: len(kinds)])

    return run


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` must not increase."""
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], np.float64)
    weights = np.array(capacity.weights) / full
    room = np.empty((len(lengths), 3))
    number, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    names = np.empty(len(lengths), np.int64)
    smallest = lengths[-1] if len(lengths) else 0
    open_, used = 0, 0
    for i, length in enumerate(lengths.tolist()):
        need = np.array([length, 1, length * length], np.float64)
        left = room[:open_] - need
        fits = np.flatnonzero((left >= 0).all(axis=1)) if open_ else ()
        if len(fits):
            if capacity.by == "norm":
                score = ((left[fits] * weights) ** 2).sum(axis=1)
            else:
                score = -(room[fits] * weights) @ (need / full)
            at = fits[score.argmin()]
        else:
            if (need > full).any():
                raise ValueError(f"a piece of {length} tokens exceeds the capacity of an empty sequence")
            at, room[open_], names[open_] = open_, full, used
            open_, used = open_ + 1, used + 1
        number[i], offset[i] = names[at], capacity.tokens - room[at, 0]
        room[at] -= need
        if room[at, 0] < smallest or room[at, 1] < 1 or room[at, 2] < smallest * smallest:
            open_ -= 1
            room[at], names[at] = room[open_], names[open_]
    return number, offset


def _pack(capacity: Capacity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in sorted_groups(batches, "shard"):
            order = [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")]
            # Pieces are placed in this order, but the rows with their ids stay where they are.
            order = pc.sort_indices(rows.select([name for name, _ in order]), order).to_numpy()
            number, offset = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
            number[order], offset[order] = best_fit(rows.column("length").to_numpy()[order], capacity)
            rows = rows.drop_columns("shard").append_column("sequence_id", pa.array(number + (int(shard) << 32)))
            yield from rows.append_column("offset", pa.array(offset)).to_batches()
            del rows
            release_memory()

    return run


def pack_documents(
    documents: DataFrame, tokenizer: str | None = None, capacity: Capacity = Capacity(), with_ids: bool = True
) -> DataFrame:
    """One row per piece of a document, with its place in a packed sequence.

    ``tokenizer`` is a ``tokenizers`` file (default: ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``).
    A document is its ids and a final id 0; a null or empty text is that id alone. Only longer
    documents than a sequence are cut: into full pieces, of which the first may be shorter.
    Returns ``doc_id, piece, start, length, ids_crc32``, with ``with_ids`` the piece's ``ids``
    as little-endian unsigned 32-bit integers, ``sequence_id`` and ``offset``. Each input row is
    packed, repeated ones too. Other columns are ignored.
    """
    path = tokenizer or default_tokenizer()
    scratch = Scratch(documents.sparkSession, "packing")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    fields = _PIECE + (", ids binary" if with_ids else "")
    pieces = scratch.keep(texts.mapInArrow(_cut(path, capacity.tokens, with_ids), fields))
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    dealt = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards)).alias("shard")
    return (
        pieces.select("*", dealt)
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_pack(capacity), f"{fields}, sequence_id long, offset long")
    )
