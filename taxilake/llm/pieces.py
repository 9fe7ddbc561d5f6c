"""SentencePiece ids of whole texts, and the texts that ids stand for, for merge-type vocabularies.

A text starts as single characters. An agenda holds every pair of neighbours that is a piece of
the vocabulary; the pair with the best score is merged first (ties: the leftmost), which brings
new pairs. No piece joins text across a space that follows another character, so each distinct
run between such places is merged once and its ids are used wherever it occurs. Runs of a word's
length are merged many at a time, each with its agenda in a row of a matrix; others use a heap.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from taxilake.llm.arrays import flat, ranges, slices, span_hashes

#: Text bytes that are encoded at once.
SLICE = 1_000_000
#: Widths of the matrices that hold runs, in characters; longer runs are merged one by one.
WIDTHS = (6, 10, 16, 32)
#: Runs whose ids a worker remembers, about.
REMEMBERED = 1_000_000
#: Runs that the library encodes as one text.
CHECKED_TOGETHER = 200
#: How the vocabulary writes a space.
_SPACE = "▁"


class PieceTokenizer:
    """Ids of texts under a merge-type model; models that normalise text are refused."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = proto.ModelProto.FromString(file.read())
        trained, normal, kind = model.trainer_spec, model.normalizer_spec, proto.ModelProto.SentencePiece
        pieces = {p.piece: (-p.score, i) for i, p in enumerate(model.pieces) if p.type == kind.NORMAL}
        if (
            trained.model_type != proto.TrainerSpec.BPE
            or not trained.byte_fallback
            or trained.treat_whitespace_as_suffix
            or normal.precompiled_charsmap
            or normal.remove_extra_whitespaces
            or not normal.escape_whitespaces
            or any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in model.pieces)
            or any(_SPACE in piece.lstrip(_SPACE) or "\n" in piece for piece in pieces)
        ):
            raise ValueError(f"{path} is not a merge-type model with byte fallback that leaves texts as they are")
        self.pieces = {piece.replace(_SPACE, " "): found for piece, found in pieces.items()}
        self.bytes = [i for i, p in enumerate(model.pieces) if p.type == kind.BYTE]
        self.prefix = " " if normal.add_dummy_prefix else ""
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        self._number_pairs()
        self._forget()

    def _number_pairs(self) -> None:
        """Tables for matrices: the id of each character, and the place and id of each pair of ids."""
        self.characters = np.full(0x110000, -1, np.int32)
        pairs = []
        for piece, (score, id_) in self.pieces.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = id_
            for i in range(1, len(piece)):
                left, right = self.pieces.get(piece[:i]), self.pieces.get(piece[i:])
                if left and right and "  " not in piece:
                    pairs.append((score, id_, left[1] << 32 | right[1]))
        pairs.sort()
        if len({p[0] for p in pairs}) != len({p[1] for p in pairs}):
            raise ValueError("pieces that are not runs of spaces share a score")
        keys = np.array([p[2] for p in pairs], np.int64)
        order = np.argsort(keys)
        # A pair's place is the first of its piece in the order of scores; pairs of no piece come last.
        first = np.searchsorted([p[0] for p in pairs], [p[0] for p in pairs])
        self.keys, self.places = np.append(keys[order], 2**62), np.append(first[order], len(pairs)).astype(np.int32)
        self.joined = np.array([*(p[1] for p in pairs), -1], np.int32)
        # ASCII characters of no piece, such as line feeds: each is its byte, whatever stands beside it.
        used = set("".join(self.pieces))
        self.alone = np.array([b < 128 and chr(b) not in used for b in range(256)])
        self.characters[:128][self.alone[:128]] = np.array(self.bytes)[:128][self.alone[:128]]

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The places of the pairs that two arrays of ids make."""
        wanted = left.astype(np.int64) << 32 | right
        found = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[found] == wanted, self.places[found], self.places[-1])

    def merge_rows(self, symbols: np.ndarray) -> np.ndarray:
        """Merge every row of a matrix of character ids; rows end in -1 and keep their order."""
        none, width = self.places[-1], symbols.shape[1]
        out, rows, columns = np.full_like(symbols, -1), np.arange(len(symbols)), np.arange(width)
        agenda = np.full(symbols.shape, none)
        pairs = np.nonzero(symbols[:, 1:] >= 0)
        agenda[pairs] = self._look_up(symbols[pairs], symbols[pairs[0], pairs[1] + 1])
        while len(rows):
            best = agenda.argmin(axis=1)
            place = agenda[np.arange(len(rows)), best]
            done = place == none
            if done.any():
                out[rows[done]] = symbols[done]
                rows, symbols, agenda, best, place = (x[~done] for x in (rows, symbols, agenda, best, place))
            # The merged pair takes the place of its left half; what follows moves up by one.
            each, later = np.arange(len(rows)), columns[:-1] > best[:, None]
            symbols[each, best] = self.joined[place]
            symbols[:, :-1] = np.where(later, symbols[:, 1:], symbols[:, :-1])
            agenda[:, :-1] = np.where(later, agenda[:, 1:], agenda[:, :-1])
            symbols[:, -1], agenda[:, -1] = -1, none
            for at in (best, best - 1):
                some = np.flatnonzero((at >= 0) & (symbols[each, np.minimum(at + 1, width - 1)] >= 0))
                agenda[each, np.maximum(at, 0)] = np.where(at >= 0, none, agenda[:, 0])
                agenda[some, at[some]] = self._look_up(symbols[some, at[some]], symbols[some, at[some] + 1])
        return out

    def merge(self, run: str) -> list[int]:
        """Ids of one run, by merging its best-scored pair of neighbours again and again."""
        symbols, last = list(run), len(run) - 1
        before, after = list(range(-1, last)), list(range(1, last + 2))

        def pair(left: int, right: int) -> tuple[float, int, int, str] | None:
            joined = symbols[left] + symbols[right]
            found = self.pieces.get(joined)
            return found and (found[0], left, right, joined)

        agenda = [p for p in map(pair, range(last), range(1, last + 1)) if p]
        heapify(agenda)
        while agenda:
            _, left, right, joined = heappop(agenda)
            # A pair is out of date once either side has been merged with another symbol.
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != len(joined):
                continue
            symbols[left], symbols[right] = joined, ""
            after[left] = after[right]
            if after[right] <= last:
                before[after[right]] = left
                if new := pair(left, after[right]):
                    heappush(agenda, new)
            if before[left] >= 0 and (new := pair(before[left], left)):
                heappush(agenda, new)
        ids = []
        for symbol in filter(None, symbols):
            found = self.pieces.get(symbol)
            ids.extend([found[1]] if found else [self.bytes[b] for b in symbol.encode()])
        return ids

    def encode(self, texts: pa.Array, checked: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's begin; a null or empty text has none.

        With ``checked``, the library encodes each run as well when it is first met.
        """
        spaced = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), _SPACE, " ")
        prefix = pc.if_else(pc.equal(pc.binary_length(spaced), 0), "", self.prefix).cast(pa.large_string())
        data, offsets = flat(pc.binary_join_element_wise(prefix, spaced, pa.scalar("", pa.large_string())))
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
        cut = np.zeros(len(data), bool)
        alone = self.alone[data]
        cut[1:] = (data[1:] == 32) & (data[:-1] != 32) | alone[1:] | alone[:-1]
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes, where, back = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if max(len(self.known), len(self.ids) // 8) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = self.known[at] != hashes
        self._learn(data, starts[where[new]], ends[where[new]], hashes[new], at[new], checked)
        at = np.searchsorted(self.known, hashes)[back]
        sizes = self.sizes[at]
        bounds = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, offsets)]
        return self.ids[ranges(self.begins[at], sizes)], bounds

    def _forget(self) -> None:
        """Start with no known runs; the last entry only ends the sorted list."""
        self.known, self.ids = np.array([2**64 - 1], np.uint64), np.empty(0, np.int32)
        self.sizes, self.begins = np.zeros(1, np.int64), np.zeros(1, np.int64)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, at: np.ndarray, checked: bool) -> None:
        """Merge new runs and keep their ids under their hashes, at their places in the sorted list."""
        if not len(starts):
            return
        sizes, begins, ids = self._merge_runs(data, starts, ends)
        if checked:
            raw = data.tobytes()
            runs = [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]
            self._check(runs, sizes, ids[ranges(begins, sizes)])
        self.known, self.sizes = np.insert(self.known, at, hashes), np.insert(self.sizes, at, sizes)
        self.begins, self.ids = np.insert(self.begins, at, begins + len(self.ids)), np.concatenate([self.ids, ids])

    def _merge_runs(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many ids each run has, where they begin, and all ids."""
        # Characters begin at every byte that does not continue one.
        before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        symbols = self.characters[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
        first, last = before[starts], before[ends]
        unknown = np.concatenate([[0], np.cumsum(symbols < 0)])
        spaces = (data[starts] == 32) & (data[np.minimum(starts + 1, len(data) - 1)] == 32)
        length = np.where((unknown[last] > unknown[first]) | spaces, WIDTHS[-1] + 1, last - first)
        sizes, begins, parts, total = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), [], 0
        for low, width in zip((0, *WIDTHS), WIDTHS):
            own = np.flatnonzero((length > low) & (length <= width))
            matrix = np.full((len(own), width), -1, np.int32)
            inside = np.arange(width) < length[own, None]
            matrix[inside] = symbols[ranges(first[own], length[own])]
            merged = self.merge_rows(matrix)
            sizes[own] = (merged >= 0).sum(axis=1)
            begins[own] = total + np.cumsum(sizes[own]) - sizes[own]
            parts.append(merged[merged >= 0])
            total += len(parts[-1])
        for i in np.flatnonzero(length > WIDTHS[-1]).tolist():
            parts.append(self.merge(data[starts[i] : ends[i]].tobytes().decode()))
            sizes[i], begins[i] = len(parts[-1]), total
            total += len(parts[-1])
        return sizes, begins, np.concatenate(parts).astype(np.int32)

    def _check(self, runs: list[str], sizes: np.ndarray, ids: np.ndarray) -> None:
        """Raise an error unless the ``sentencepiece`` library gives runs on lines of their own the same ids."""
        texts = ["\n" + "\n".join(runs[i : i + CHECKED_TOGETHER]) for i in range(0, len(runs), CHECKED_TOGETHER)]
        found = chain.from_iterable(line[len(self.prefix) :] for line in self.library.encode(texts, num_threads=1))
        ends = np.cumsum(sizes + 1)
        expected = np.full(ends[-1], self.bytes[10])
        expected[ranges(ends - sizes, sizes)] = ids
        found = np.fromiter(found, np.int32)
        if len(found) != len(expected) or (found != expected).any():
            raise ValueError("the merged ids differ from those of the sentencepiece library")


@cache
def _tokenizer(path: str) -> PieceTokenizer:
    return PieceTokenizer(path)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(documents: DataFrame, model: str | None = None, checked: bool = True) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every text, without begin or end ids.

    ``model`` is a ``sentencepiece`` file that every executor can open (default:
    ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``). A null or empty text has no ids. Each input
    row gives one row, repeated ones too; other columns are ignored. With ``checked``, the
    library encodes every batch's new runs as well, and the job fails if an id differs.
    """
    path = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                ids, bounds = tokenizer.encode(part.column("text"), checked)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the library decodes them to (null or no ids: empty)."""
    path = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _tokenizer(path).library
        for batch in batches:
            ids, at = batch.column("ids").flatten().to_numpy(), 0
            texts = []
            for size in pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_pylist():
                texts.append(library.decode(ids[at : at + size].tolist()))
                at += size
            yield batch.append_column("text", pa.array(texts, pa.string()))

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")


def piece_report(documents: DataFrame, model: str | None = None) -> DataFrame:
    """Number and digest of each document's ids, and the digest of the text they decode to."""
    return decode_ids(encode_texts(documents, model), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
