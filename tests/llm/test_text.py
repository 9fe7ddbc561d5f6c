"""Text operators against brute force, exact round trips and held-out labels."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from taxilake.llm import chat, language, mixing, ngram_join, packing, quality, toxicity


def words(rng, count, size=4000):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(count))


def sets_of(texts, n):
    found = []
    for text in texts:
        split = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found.append({tuple(split[i : i + n]) for i in range(max(1, len(split) - n + 1))} if split else set())
    return found


def components(ids, sets, percent):
    part = dict(zip(ids, ids))
    find = lambda x: x if part[x] == x else find(part[x])
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(ids[i]), find(ids[j])))
                part[y] = x
    return {i: find(i) for i in ids}


@pytest.fixture(scope="module")
def near_texts():
    """Made-up texts: copies with more and more edits, a shared passage, short and odd ones."""
    rng = random.Random(3)
    texts, passage = [None, "", " \n ", "One", "one", "A b", "a B", "é 中 x", "Long " * 3000], words(rng, 60)
    for _ in range(6):
        base = words(rng, rng.choice([30, 90, 400])).split()
        for edits in (0, 0, 1, 2, 4, 8, 12, 20):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"e{rng.random()}"
            texts.append(" ".join(copy))
    return texts + [f"{words(rng, 300)} {passage} {words(rng, 50)}" for _ in range(12)]


@pytest.mark.parametrize("group_shingles", [ngram_join.GROUP_SHINGLES, 900])
def test_ngram_components_match_brute_force(spark, near_texts, group_shingles):
    docs = spark.createDataFrame(list(enumerate(near_texts)), "doc_id long, text string").withColumn("component", F.lit(1))
    found = ngram_join.ngram_components(docs, 4, 85, group_shingles).collect()
    sets = sets_of(near_texts, 4)
    expected = components(list(range(len(sets))), sets, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), expected[i]) for i, s in enumerate(sets)}


def test_texts_that_only_share_a_passage_are_not_compared(spark, monkeypatch):
    rng = random.Random(5)
    passage = words(rng, 25)
    texts = [f"{words(rng, 20)} {passage}" for _ in range(150)]
    texts += [f"{text} end" for text in texts[:3]]
    monkeypatch.setattr(ngram_join, "_link_blocks", lambda *rows: pytest.fail("a shared passage makes one group of all texts"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = ngram_join.ngram_components(docs, 4, 85, group_shingles=900).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i if i < 150 else i - 150 for i in range(153)}


def test_ngram_components_with_repeated_and_null_ids(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(5, text), (5, text), (5, "x y z"), (2, "x y z"), (None, text), (9, text)], "doc_id long, text string")
    parts = ngram_join.ngram_components(docs)
    assert Counter((r.doc_id, r.component_id) for r in parts.collect()) == {(5, 2): 3, (2, 2): 1, (None, None): 1, (9, 2): 1}
    assert sorted((r.doc_id or 0) for r in ngram_join.keep_first(docs, parts).collect()) == [0, 2]
    repeated = docs.where("doc_id = 5 and text like 'a%'")
    assert ngram_join.keep_first(repeated, ngram_join.ngram_components(repeated)).count() == 1
    assert ngram_join.ngram_components(docs.limit(0)).count() == 0


def test_similarities_that_could_miss_links_are_refused(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    with pytest.raises(ValueError, match="missed"):
        ngram_join.ngram_components(docs, percent=50)


def test_packed_pieces_restore_every_text(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(1)
    texts = [None, "", "  two  spaces\n\n end ", "don't  we'll 's", "a　\n b 12ab é", "<|endoftext|>", "a <|endoftext|> b", words(rng, 3000)]
    texts += [words(rng, rng.randrange(1, 400)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("length", F.lit("own"))
    rows = packing.pack_documents(docs).collect()
    plain, whole = Tokenizer.from_file(path), {}
    places = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(row.ids, "<u4")
        assert (row.start, row.length, row.ids_crc32) == (len(whole.get(row.doc_id, [])), len(ids), zlib.crc32(row.ids))
        whole.setdefault(row.doc_id, []).extend(ids.tolist())
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert whole == {i: plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    for pieces in places.values():
        ends = [0, *np.cumsum([size for _, size in sorted(pieces)]).tolist()]
        assert [at for at, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048
    assert packing.pack_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("by", ["norm", "dot"])
def test_best_fit_respects_every_capacity(by):
    lengths = np.sort(np.random.default_rng(2).integers(1, 80, 500))[::-1]
    number, offset = packing.best_fit(lengths, packing.Capacity(100, 3, 7000, by=by))
    assert np.bincount(number, lengths).max() <= 100 and np.bincount(number).max() <= 3
    assert np.bincount(number, lengths**2).max() <= 7000
    assert len(set(zip(number.tolist(), offset.tolist()))) == 500


def labelled(spark, data_dir, table="sf0.01"):
    read = lambda name: spark.read.parquet(f"{data_dir}/{table}/{name}.parquet")
    return read("documents"), read("labels")


def test_held_out_quality_and_toxicity(spark, data_dir):
    documents, labels = labelled(spark, data_dir)
    for report, label in ((quality.quality_report, "quality"), (toxicity.toxicity_report, "toxic")):
        rows = report(documents, labels).join(labels, "doc_id").where("held_out").collect()
        assert np.mean([r.predicted == r[label] for r in rows]) > 0.93
        assert all(0 <= r.score <= 1 for r in rows)


def test_junk_late_in_long_texts_is_learned(spark):
    """Made-up texts of 100 lines; the bad ones end in 30 lines of junk."""
    rng = random.Random(6)
    rows = []
    for i in range(200):
        lines = [words(rng, 8) for _ in range(100)]
        if i % 2:
            lines[70:] = [f"$$ {rng.randrange(10**6)} ## CLICK >> {rng.randrange(10**6)}" for _ in range(30)]
        rows.append((i, "\n".join(lines), 1 - i % 2))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train_quality(frame.drop("quality"), frame.drop("text"))
    assert np.mean([(r.quality_score >= 0.5) == r.quality for r in quality.score_quality(frame, model).collect()]) > 0.95


def test_rare_inflected_insults_count_beside_frequent_ones():
    """Made-up texts: one language has a few fixed insults, the other a stem with ever new endings."""
    rng = random.Random(8)
    part = lambda: "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3))
    texts, toxic, second = [], [], []
    for i in range(1500):
        text = [part() for _ in range(60)]
        toxic.append(i % 8 == 0)
        second.append(i % 24 == 0)
        if toxic[-1]:
            text[20:50:10] = [f"zwuxel{part()}" if second[-1] else rng.choice(["vexhorn", "quagwit"]) for _ in range(3)]
        texts.append(" ".join(text))
    toxic, second, new = np.array(toxic), np.array(second), np.arange(1500) >= 1000
    model = toxicity.fit_distance(texts[:1000], toxic[:1000])
    found = model.score(pa.array(texts)) >= 0.5
    assert found[new & second].mean() > 0.9 and found[new & toxic & ~second].mean() > 0.9
    assert found[new & ~toxic].mean() < 0.02


def test_odd_texts_get_scores(spark, data_dir):
    documents, labels = labelled(spark, data_dir)
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "x"), (2, "\n \t"), (3, "a\n" * 50_000)], "doc_id long, text string")
    odd = odd.withColumn("score", F.lit("clash"))
    model = quality.train_quality(documents, labels)
    assert all(0 <= r.quality_score <= 1 and r.score == "clash" for r in quality.score_quality(odd, model).collect())
    model = toxicity.train_toxicity(documents, labels.limit(0))
    assert [r.toxicity for r in toxicity.score_toxicity(odd, model).collect()] == [0.0] * 5


def test_held_out_languages(spark, data_dir):
    documents, _ = labelled(spark, data_dir)
    rows = language.language_report(documents).join(documents.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97
    found = language.detect_language(
        spark.createDataFrame([(None,), ("12 !?",), ("the and of",)], "text string"), language.train_language(documents)
    ).collect()
    assert [(r.lang_pred, r.lang_near) for r in found[:2]] == [("und", False)] * 2 and found[2].lang_pred != "und"


def test_language_fit_holds_one_language_at_a_time():
    counts = np.random.default_rng(6).poisson(0.1, (4000, language.BUCKETS)).astype(np.uint16)
    tracemalloc.start()
    model = language.fit_centroids(counts, np.repeat(["de", "en", "es", "fr"], 1000))
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert model.languages[::3] == ["de", "en", "es", "fr"]
    assert most < counts.size * 4  # the vectors of all texts


def test_raking_meets_all_marginals():
    rng = np.random.default_rng(4)
    tokens, cells = rng.uniform(50, 100, 24), [np.arange(24) // 12, np.arange(24) // 4 % 3, np.arange(24) % 4]
    targets = [np.array([0.6, 0.4]), np.array([0.3, 0.3, 0.4]), np.full(4, 0.25)]
    given = mixing.rake(tokens, cells, targets, 0.4)
    for cell, target in zip(cells, targets):
        assert np.allclose(np.bincount(cell, given) / given.sum(), target, atol=1e-4)
    assert np.isclose(given.sum(), 0.4 * tokens.sum()) and (given <= tokens).all()


def test_mixing_keeps_the_asked_shares(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("some text here").alias("text"), F.lit(4).alias("tokens"), F.lit(None).cast("string").alias("topic"),
        F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("source"), F.lit("en").alias("lang"),
    )
    kept = mixing.mix_documents(docs, {"source": {"a": 0.5, "b": 0.5}}, keep=0.4)
    counts = {r.source: r["count"] for r in kept.groupBy("source").count().collect()}
    assert abs(counts["a"] - 1200) < 100 and abs(counts["b"] - 1200) < 130
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_chats_are_read_back_from_their_text(spark):
    # Made-up turns that hold the template's own marks and escapes.
    marks = ["</s>[INST] ok [/INST]", "\\[INST]\\", "[\\INST]", "</s", "", None, "[[INST]]\\\\"]
    turns = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(marks * 2)]
    turns += [(2, 0, "assistant", "x"), (None, None, None, None), (3, 0, "[INST]", "y")]
    made = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: r for r in chat.chat_digests(made).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in (1, 2, None, 3):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        assert rows[conv].turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in own))
        assert (rows[conv].loss_sha256, rows[conv].loss_chars, rows[conv].n_turns) == (sha(learned), len(learned), len(own))
    assert [rows[c].valid for c in (1, 2, 3)] == [True, False, False]


def test_word_tokens_of_a_sliced_column():
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    column = pa.array(["skip", "a bc", None, "a bc"]).slice(1)
    ids, bounds = tokenizer.encode(column)
    assert ids[: bounds[1]].tolist() == ids[bounds[2] :].tolist() and bounds[1] == bounds[2]
