"""Words that are likely misspellings of more frequent words, found with FM-indexes.

Two words are near if one inserted, deleted or replaced character turns one into the other. The
error lies in one half of a word, so the other half occurs unchanged at the same end of its
neighbour. A search matches that half exactly and then extends across the other half, where it
may leave the word once. It works on an interval of suffix ranks, which shrinks with each
character, in an index of the delimited vocabulary: one of the words as they are for searches
from the end, one of the mirrored words for searches from the beginning.

Words are dealt by their halves, so a search meets all its neighbours in one shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.llm.arrays import ranges
from taxilake.llm.scratch import Scratch
from taxilake.llm.streams import sorted_groups

#: What counts as a letter of a word.
LETTERS = "A-Za-zÀ-ÿ"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Vocabulary entries that one shard indexes, about.
SHARD_WORDS = 50_000
#: Searches that run together.
BLOCK = 5_000


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, each followed by a delimiter (0), and where each word begins."""
    text = np.frombuffer("".join(f"{word}\0" for word in words).encode("utf-32-le"), np.uint32).astype(np.int64)
    return text, np.concatenate([[0], np.flatnonzero(text == 0) + 1])


class SuffixIndex:
    """An FM-index of delimited words; intervals of suffix ranks are extended to the left."""

    def __init__(self, words: list[str]):
        text, starts = _codes(words)
        self.letters, text = np.unique(text, return_inverse=True)
        n, owner = len(text), np.repeat(np.arange(len(words)), np.diff(starts))
        # Rank suffixes by their first 1, 2, 4, ... characters; delimiters differ by position.
        rank = np.where(text == 0, np.arange(n), text + n)
        width = 1
        while True:
            order = np.argsort(rank, kind="stable")
            new = np.concatenate([[0], np.cumsum(np.diff(rank[order]) != 0)])
            rank = np.empty(n, np.int64)
            rank[order] = new
            if new[-1] == n - 1:
                break
            behind = np.minimum(np.arange(n) + width, n - 1)
            rank, width = rank * n + rank[behind], width * 2
        self.before, self.owner = text[order - 1], owner[order]
        self.before[order == 0] = 0
        self.n, self.n_words = n, len(words)
        #: Letter before each suffix, with the suffix's rank; its place is the rank of the longer suffix.
        self.steps = np.sort(self.before * n + np.arange(n))

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put ``letter`` before what each interval matches; unknown letters (-1) match nothing."""
        low, high = (np.searchsorted(self.steps, letter * self.n + edge) for edge in (low, high))
        return low, np.where(letter > 0, high, low)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every interval with each letter that may precede it: (number of the interval, letter)."""
        size, kinds = high - low, len(self.letters)
        narrow = np.flatnonzero(size <= kinds)
        seen = np.repeat(narrow, size[narrow]) * kinds + self.before[ranges(low[narrow], size[narrow])]
        wide = (np.flatnonzero(size > kinds)[:, None] * kinds + np.arange(kinds)).ravel()
        both = np.concatenate([np.unique(seen), wide])
        both = both[both % kinds > 0]
        return both // kinds, both % kinds

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (word, indexed word) with one error before the last ``exact`` characters."""
        text, starts = _codes(words)
        known = np.searchsorted(self.letters, text).clip(max=len(self.letters) - 1)
        text = np.where(self.letters[known] == text, known, -1)
        word, left = np.arange(len(words)), np.diff(starts) - 1
        stop, low, high = left - exact, np.zeros(len(words), np.int64), np.full(len(words), self.n_words)
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def keep(states: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
            some = states[2] < states[3]
            return tuple(column[some] for column in states)

        def step(states: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
            word, left, low, high = states
            return keep((word, left - 1, *self.extend(text[starts[word] + left - 1], low, high)))

        # ``left`` characters are still to be matched: down to ``stop`` without an error ...
        states, ready = (word, left, low, high), []
        while len(states[0]):
            at_half = states[1] == stop[states[0]]
            ready.append(tuple(column[at_half] for column in states))
            states = step(tuple(column[~at_half] for column in states))
        clean = tuple(map(np.concatenate, zip(*ready))) if ready else states
        wrong = tuple(column[:0] for column in clean)
        # ... and from there with one error, taken at any place.
        while len(clean[0]) or len(wrong[0]):
            word, left, low, high = clean
            of, letter = self.letters_before(low, high)
            longer = (word[of], left[of], *self.extend(letter, low[of], high[of]))
            more = left > 0
            other = left[of] > 0
            other[other] = letter[other] != text[starts[word[of[other]]] + left[of[other]] - 1]
            replaced = (longer[0][other], longer[1][other] - 1, longer[2][other], longer[3][other])
            shorter = (word[more], left[more] - 1, low[more], high[more])
            done = wrong[1] == 0
            found.append(self._whole(*(column[done] for column in wrong)))
            wrong = step(tuple(column[~done] for column in wrong))
            wrong = keep(tuple(map(np.concatenate, zip(wrong, longer, replaced, shorter))))
            clean = step(tuple(column[more] for column in clean))
        pairs = np.unique(np.concatenate([a * self.n_words + b for a, b in found] or [np.empty(0, np.int64)]))
        return pairs // self.n_words, pairs % self.n_words

    def _whole(self, word: np.ndarray, left: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The indexed words that begin where an interval's match begins."""
        rows = ranges(low, high - low)
        first = self.before[rows] == 0
        return np.repeat(word, high - low)[first], self.owner[rows[first]]


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each shard's searches: how many, and the most frequent one."""
    for _, rows in sorted_groups(batches, "bucket"):
        half, asked = (rows.column(name).to_numpy() for name in ("half", "asked"))
        words, n, mirrored = rows.column("word").to_pylist(), rows.column("n").to_numpy(), rows.column("mirrored")[0].as_py()
        if not asked.any() or asked.all():
            continue
        indexed = list(dict.fromkeys(w for w, a in zip(words, asked) if not a))
        count = dict(zip(words, n.tolist()))
        index = SuffixIndex(indexed)
        searches = np.flatnonzero(asked)
        for start in range(0, len(searches), BLOCK):
            own = searches[start : start + BLOCK]
            best: dict[str, list] = {}
            for a, b in zip(*(pair.tolist() for pair in index.near([words[i] for i in own], half[own]))):
                word, other = words[own[a]], indexed[b]
                # What agrees in both halves' searches is left to the mirrored index.
                length = len(word) - int(half[own[a]])
                if other == word or (not mirrored and other.startswith(word[:length])):
                    continue
                rank = (-count[other], other[::-1] if mirrored else other)
                kept = best.setdefault(word, [0, rank])
                kept[0], kept[1] = kept[0] + 1, min(kept[1], rank)
            if best:
                columns = [list(best), [b[0] for b in best.values()], [b[1][1] for b in best.values()], [-b[1][0] for b in best.values()]]
                columns[0] = [w[::-1] for w in columns[0]] if mirrored else columns[0]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "n_near", "form", "form_n"])


def _dealt(words: DataFrame, shortest: int, shards: int) -> DataFrame:
    """Every word as a search and as an entry, under each half that a search could come with."""
    size = F.char_length("word")
    end = lambda length: F.floor((length + 1) / 2).cast("int")
    begin = lambda length: F.floor(length / 2).cast("int")
    parts = []
    for mirrored, half in ((False, end), (True, begin)):
        text = F.reverse("word") if mirrored else F.col("word")
        halves = F.array_distinct(F.array(*(half(size + more) for more in (-1, 0, 1))))
        entries = words.select(text.alias("word"), "n", F.lit(False).alias("asked"), F.explode(halves).alias("half"))
        searches = words.select(text.alias("word"), "n", F.lit(True).alias("asked"), half(size).alias("half"))
        parts.append(entries.where(F.col("half") >= half(F.lit(shortest))).union(searches).withColumn("mirrored", F.lit(mirrored)))
    key: Column = F.xxhash64("half", F.expr("right(word, half)"))
    return parts[0].union(parts[1]).withColumn("bucket", F.pmod(key, F.lit(shards)) * 2 + F.col("mirrored").cast("int"))


def count_words(documents: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """``word`` and ``n`` of runs of letters with ``shortest`` characters and ``least`` occurrences or more.

    Only A to Z are lower-cased. Null texts have no words.
    """
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return documents.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def spelling_variants(documents: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The words of all texts, each with the more frequent word that it is likely a variant of.

    ``documents`` needs a ``text`` column; null and empty texts have no words, repeated rows count
    again, and other columns are ignored. A word's ``form`` is its near word with the largest
    ``n`` (ties: the smallest in code-point order), if that is at least ``ratio`` times its own,
    else null. ``root`` is the last word reached by following forms, or the word itself. Returns
    ``word, form, root, n, n_near, form_n``; ``n_near`` is the number of near words.
    """
    if shortest < 2 or ratio < 2:
        raise ValueError("words need two characters or more, and a form must be at least twice as frequent")
    scratch = Scratch(documents.sparkSession, "spelling")
    words = scratch.keep(count_words(documents, shortest, least))
    shards = max(1, -(-words.count() // shard_words))
    searched = (
        _dealt(words, shortest, shards)
        .repartition(2 * shards, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_search, "word string, n_near long, form string, form_n long")
    )
    near = searched.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    )
    often = -F.col("best.less") >= ratio * F.col("n")
    named = scratch.keep(
        words.join(near, "word", "left").select(
            "word", F.when(often, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(often, -F.col("best.less")).alias("form_n"),
        )
    )
    # Each round doubles how many forms have been followed; n grows with each, so chains end.
    links = named.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = scratch.keep(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            break
        links = links.drop("moved")
    return named.join(links.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
