"""The prefix trie, piece ids and spelling variants against brute force and the library."""

import hashlib
import os
import random
import string
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F

from taxilake.llm import pieces, prefix_trie, spelling

TURNS = "conv_id long, turn long, role string, text string"


def trie_by_hand(conversations: dict) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    totals, rows = {}, []
    for prefix in sorted(members, key=len, reverse=True):
        own, below = members[prefix], [totals[c] for c in children[prefix]]
        text = prefix[-1][1] if prefix else ""
        totals[prefix] = (sum(b[0] for b in below) or 1, (len(own) - 1) * len(text) + sum(b[1] for b in below))
        ends = sorted(c for c in own if len(conversations[c]) == len(prefix))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        parent = min(members[prefix[:-1]]) if prefix else None
        rows.append((min(own), len(prefix), parent, len(own), len(below), *totals[prefix], digest))
    return sorted(rows, key=str)


def made_up_chats() -> dict:
    """Chats made up for the test: a third are copies of one, many share openings, some have no turns."""
    draw = random.Random(5)
    common = [("user", "hello"), ("assistant", "hi 😀"), ("user", "bye")]
    chats = {c: common for c in range(0, 300, 3)}
    for c in range(300):
        if c not in chats:
            own = [(draw.choice(["user", "assistant", ""]), draw.choice(["a", "bb", "", "ünï"])) for _ in range(draw.randrange(7))]
            chats[c] = common[: draw.randrange(4)] + own
    chats[-5] = [("user", "x" * 50_000)] * 40
    return chats


@pytest.mark.parametrize("subtree_turns", [1, 30, 100_000])
def test_trie_equals_one_built_by_hand(spark, subtree_turns):
    chats = made_up_chats()
    rows = [(c, i, role or None, text or None) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 0, "user", "no chat")], TURNS).withColumns({"depth": F.lit("own"), "k1": F.lit("own")})
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = prefix_trie.prefix_trie(turns, ids, subtree_turns=subtree_turns, shard_turns=200).collect()
    assert sorted(map(tuple, found), key=str) == trie_by_hand(chats)


def test_trie_orders_null_and_repeated_turns(spark):
    rows = [(1, 2, "b", "b"), (1, None, "c", "c"), (1, 2, "a", "a"), (1, 2, "a", "a")]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted(map(tuple, found), key=str) == trie_by_hand({1: [("c", "c"), ("a", "a"), ("a", "a"), ("b", "b")]})
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_queue_returns_items_in_order_after_spilling():
    draw, queue, waiting = random.Random(1), prefix_trie.SpillingQueue(held=10), []
    for key in range(200):
        for _ in range(draw.randrange(8)):
            item = (draw.randrange(key, 220), draw.random())
            queue.push(item)
            waiting.append(item)
        assert list(queue.take((key,))) == sorted(i for i in waiting if i[0] == key)
    assert queue.files


def test_piece_ids_equal_the_library(spark):
    """Random text, with marks that look like control pieces, made up for the test."""
    draw = random.Random(3)
    parts = ["the ", "ing", " ", "  ", "▁", "\n", "\t", "\0", "é", "中", "😀", "</s>", "<0x41>", "1", "é", " ", "x" * 50]
    texts = ["".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(3_000)]
    texts += [None, "", " ", "a" * 30_000, "same text", "same text"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("own"))
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    found = {r.doc_id: r for r in pieces.decode_ids(pieces.encode_texts(documents, checked=False)).collect()}
    assert len(found) == len(texts)
    for doc_id, text in enumerate(texts):
        expected = library.encode(text or "")
        assert found[doc_id].ids == expected
        assert found[doc_id].text == library.decode(expected)


def test_pieces_of_no_documents(spark):
    assert pieces.piece_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_model_that_is_not_merged_is_refused(tmp_path):
    model = pieces.proto.ModelProto()
    model.trainer_spec.model_type = pieces.proto.TrainerSpec.UNIGRAM
    path = os.path.join(tmp_path, "own.model")
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    with pytest.raises(ValueError, match="merge-type"):
        pieces.PieceTokenizer(path)


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants_by_hand(counts: dict) -> list[tuple]:
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}
    rows = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return sorted(rows)


@pytest.mark.parametrize("shard_words", [20, 50_000])
def test_variants_equal_comparing_all_words(spark, shard_words):
    draw = random.Random(11)
    counts = {"commonword": 700, "commonwrd": 130, "comonwrd": 20, "comonwd": 5, "aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "ÀÉîöüß": 6, "Àéîöüß": 40}
    for _ in range(300):
        counts["".join(draw.choices("abc", k=draw.randrange(6, 9)))] = draw.choice([5, 6, 30, 200])
    texts = [(f"{word}, " * n,) for word, n in counts.items()] + [(None,), ("",), ("short " * 9 + "rareword",), (" 12\t" * 5,)]
    documents = spark.createDataFrame(texts, "text string").withColumns({"word": F.lit("own"), "n": F.lit("own")})
    found = spelling.spelling_variants(documents, shard_words=shard_words).collect()
    assert sorted(map(tuple, found)) == variants_by_hand(counts)


def test_only_ascii_letters_are_lowered_and_rare_words_left_out(spark):
    documents = spark.createDataFrame([("WORDEN worden WÖRDEN " * 3,)], "text string")
    assert {r.word: r.n for r in spelling.count_words(documents, least=3).collect()} == {"worden": 6, "wÖrden": 3}
    assert spelling.spelling_variants(documents.limit(0)).count() == 0


def test_suffix_index_finds_every_occurrence():
    draw = random.Random(2)
    words = sorted({"".join(draw.choices(string.ascii_lowercase[:3], k=draw.randrange(1, 9))) for _ in range(300)})
    index = spelling.SuffixIndex(words)
    exact = spelling.np.array([len(w) // 2 for w in words])
    found = Counter(zip(*(pair.tolist() for pair in index.near(words, exact))))
    for a, word in enumerate(words):
        keep = len(word) // 2
        for b, other in enumerate(words):
            within = other[len(other) - keep :] == word[len(word) - keep :] and len(other) >= keep
            rest = one_edit_apart(word[: len(word) - keep], other[: len(other) - keep])
            if within and rest:
                assert found[a, b] == 1
