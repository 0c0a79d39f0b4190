"""Token, quality, toxicity and packing operators on small rows, against plain Python."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from ledgerlake.llm import byte_pairs, packing, quality_model, quality_rules, queries, toxicity, unigram_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts for these tests, odd ones included.
TEXTS = [None, "", "   \n\t ", "one", "a b", "the cat sat\nthe cat sat\n\nthe cat sat on", "x" * 3000,
         " lead  two   spaces\n\n end ", "ß中🙂 isn't <|endoftext|> 12345!!", "a b a b a b a b", "same same same same",
         "word " * 5000, "tab\x1cjoined\x85 no　gap", "*** $$$ || <b>"]


def documents(spark, texts=TEXTS, **extra):
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 3}", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_pairs_equal_the_library():
    coder = byte_pairs.byte_pairs(vocabulary("byte_bpe_multi_50k.tiktoken"))
    tokens = byte_pairs.token_bytes(vocabulary("byte_bpe_multi_50k.tiktoken"))
    known = tiktoken.Encoding("t", pat_str=byte_pairs.SPLIT, mergeable_ranks=coder.ranks, special_tokens={})
    draw = random.Random(3)
    mixed = ["".join(draw.choice("aab  the\n\tingß中🙂'sl.,!=-0") for _ in range(40)) for _ in range(2000)]
    for text in [t or "" for t in TEXTS] + mixed:
        ids = coder.encode(text).tolist()
        assert ids == known.encode_ordinary(text)
        assert b"".join(map(tokens.get, ids)) == text.encode()


def test_encode_and_decode_columns(spark):
    docs = documents(spark).withColumn("ids", byte_pairs.encode("text"))
    for row in docs.select("text", "ids", byte_pairs.decode("ids").alias("back")).collect():
        assert bytes(row["back"]) == (row["text"] or "").encode()
    assert documents(spark, []).select(byte_pairs.encode("text")).collect() == []


def test_token_digests_equal_the_library(spark, tmp_path):
    documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    ranks = byte_pairs.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))
    known = tiktoken.Encoding("t", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = queries.token_digests(spark, str(tmp_path)).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        text = TEXTS[row["doc_id"]] or ""
        ids = known.encode_ordinary(text)
        assert tuple(row)[1:] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                  hashlib.sha256(text.encode()).hexdigest())


def test_unigram_counts_equal_brute_force(spark):
    scores = unigram_counts.rank_scores(byte_pairs.read_ranks(unigram_counts.default_ranks()))
    trie = unigram_counts.WordTrie(scores, limit=60)  # so small that it starts anew often
    for word in ["the", "thething", "thesis", "ß中", "aaaa", "thinger"]:
        text = word.encode()
        best = max((sum(scores.get(p, -1e9) for p in parts), -len(parts)) for cuts in range(len(text))
                   for at in itertools.combinations(range(1, len(text)), cuts)
                   for parts in [[text[i:j] for i, j in zip((0, *at), (*at, len(text)))]])
        assert trie.count(word) == -best[1]
    rows = documents(spark).select("text", unigram_counts.token_count("text").alias("n")).collect()
    assert [r["n"] for r in rows[:3]] == [0, 0, rows[2]["n"]] and all(r["n"] > 0 for r in rows[2:])


def test_unigram_search_stops_where_no_piece_ends():
    class Counted(dict):
        asked = 0

        def __contains__(self, part):
            self.asked += 1
            return super().__contains__(part)

    trie = unigram_counts.WordTrie({b"ab": -1.0, b"x" * 50: -2.0})
    trie.endings = Counted(trie.endings)
    assert trie.count("q" * 100) == 100 and trie.endings.asked == 100
    assert trie.count("x" * 50) == 1


def test_unigram_search_begins_at_the_longest_known_prefix():
    class Counted(dict):
        asked = 0

        def get(self, *key):
            self.asked += 1
            return super().get(*key)

        def __contains__(self, prefix):
            self.asked += 1
            return super().__contains__(prefix)

    trie = unigram_counts.WordTrie({b"ab": -1.0})
    trie.nodes = Counted(trie.nodes)
    assert trie.count("ab" * 50) == 50
    trie.nodes.asked = 0
    assert trie.count("ab" * 50 + "a") == 51 and trie.nodes.asked == 2


def test_text_measures_equal_plain_python(spark):
    for row in quality_rules.text_measures(documents(spark)).collect():
        text = row["text"] or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(repeated)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: bad ones are full of symbols, toxic ones hold made-up insults."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choice("abcdeilnorst") for _ in range(draw.randint(2, 8))) for _ in range(400)]
    rows, labels = [], []
    for i in range(600):
        words = [draw.choice(vocabulary) for _ in range(80)]
        bad, toxic = i % 4 == 0, i % 5 == 0
        if toxic:
            for at in range(10, 40, 6):
                words[at] = draw.choice(["Grumbold!", "snozzard", "fleebin,"])
        if bad:
            words = [w + draw.choice(["***", "&&&"]) for w in words]
        rows.append((i, " ".join(words)))
        labels.append((i, int(not bad), int(toxic)))
    return (spark.createDataFrame(rows, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_rules_find_bad_texts(labelled):
    docs, labels = labelled
    rules = quality_rules.learn_rules(docs, labels.where("doc_id < 400"))
    assert rules.rules
    judged = quality_rules.judged(docs, rules).where("doc_id >= 400").join(labels, "doc_id").collect()
    assert all(r["kept"] == bool(r["quality"]) for r in judged)


def test_scores_on_held_out_texts(labelled):
    docs, labels = labelled
    seen = labels.where("doc_id < 400")
    model = quality_model.fit_quality(docs, seen)
    scored = docs.select("doc_id", quality_model.quality_score("text", model).alias("p")).join(labels, "doc_id")
    held = scored.where("doc_id >= 400").collect()
    assert np.mean([(r["p"] >= 0.5) == r["quality"] for r in held]) > 0.95
    toxic = toxicity.toxic_passages(docs, toxicity.fit_toxicity(docs, seen)).join(labels, "doc_id")
    held = toxic.where("doc_id >= 400").collect()
    assert np.mean([(r["probability"] >= 0.7) == r["toxic"] for r in held]) > 0.95
    assert all(9 <= p["first_word"] <= 40 for r in held if r["toxic"] for p in r["passages"])


def test_words_share_character_ngrams_of_three_sizes():
    grams = ["<to>", "<t", "to", "o>", "<to", "to>", "<to>"]
    assert quality_model.features("to") == [zlib.crc32(g.encode()) % quality_model.BUCKETS for g in grams]


def test_words_and_beginnings_are_counted_by_spark(spark):
    """Made-up words; the second text is a near copy of the first with the same label."""
    rows = [(1, "Gribble, gribbles a b c d e f", 1), (2, "gribble gribbles a b c d e f", 1), (3, "grib x", 0)]
    counts = toxicity._word_counts(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    got = {r["word"]: (r["toxic"], r["other"]) for r in counts.collect()}
    assert got == {"": (1, 1), "gribble": (1, 0), "gribbles": (1, 0), "grib*": (1, 1), "gribb*": (1, 0), "gribbl*": (1, 0),
                   "gribble*": (1, 0), "gribbles*": (1, 0), "grib": (0, 1), "x": (0, 1), **{w: (1, 0) for w in "abcdef"}}
    # One Python function makes the words and one drops copies; no third one holds a table of counts.
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_toxic_stems_with_many_endings(spark):
    """Made-up texts: every toxic word is rare, as a made-up stem takes a new ending each time."""
    draw = random.Random(8)
    def ending(size):
        return "".join(draw.choice("abcdeilnorst") for _ in range(size))
    common = [ending(draw.randint(2, 8)) for _ in range(400)]
    rows = []
    for i in range(600):
        words = [draw.choice(common) for _ in range(80)]
        if i % 10 == 0:
            for at in range(10, 40, 6):
                words[at] = draw.choice(["grumbo", "Snozza"]) + ending(5)
        rows.append((i, " ".join(words), int(i % 10 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    found = toxicity.toxic_passages(docs, model).where("doc_id >= 400").collect()
    assert all((r["probability"] >= 0.7) == (r["doc_id"] % 10 == 0) for r in found)


def test_models_without_labels(spark):
    docs, none = documents(spark), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_rules.learn_rules(docs, none).rules == []
    assert quality_rules.judged(docs, quality_rules.DecisionList([])).count() == len(TEXTS)
    model = quality_model.fit_quality(docs, none)
    scores = docs.select(quality_model.quality_score("text", model).alias("p")).collect()
    assert {round(r["p"], 6) for r in scores} == {0.5}
    assert toxicity.toxic_passages(docs, toxicity.fit_toxicity(docs, none)).where("probability > 0.1").count() == 0


def test_segments_are_the_best_ones():
    draw = random.Random(9)
    for _ in range(300):
        scores = [draw.choice([0, 0, 0, 1.0, 2.5]) for _ in range(12)]
        found = toxicity.maximal_segments([(i, s) for i, s in enumerate(scores) if s], 0.7)
        values = [s or -0.7 for s in scores]
        best = max((sum(values[i:j]) for i in range(12) for j in range(i + 1, 13)), default=0)
        assert not found and best < 0 or abs(max(f[2] for f in found) - best) < 1e-9
        assert all(abs(sum(values[a:b]) - s) < 1e-9 for a, b, s in found)
        assert all(one[1] <= two[0] for one, two in zip(found, found[1:]))


def test_packing_keeps_every_token_once(spark):
    known = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    known.encode_special_tokens = True
    docs = documents(spark)
    for shares in (None, {"s1": 0.7, "s2": 0.3}):
        pieces = packing.pack(docs, shares=shares).toPandas()
        for i, text in enumerate(TEXTS):
            ids = np.array([*known.encode(text or "", add_special_tokens=False).ids, packing.END], "<u4")
            own = pieces[pieces.doc_id == i].sort_values("start")
            assert zlib.crc32(b"".join(map(bytes, own.token_bytes))) == zlib.crc32(ids.tobytes())
            assert set(own.doc_tokens) == {len(ids)}
        for _, rows in pieces.groupby("sequence_id"):
            rows = rows.sort_values("offset")
            assert rows.offset.tolist() == [0, *np.cumsum(rows.length)[:-1]] and rows.length.sum() <= 2048
    assert packing.pack(documents(spark, [])).collect() == []


def test_packing_leaves_texts_where_they_are(spark, monkeypatch):
    docs = documents(spark, [f"word {i} " * 40 for i in range(60)]).fillna({"source": ""})
    monkeypatch.setattr(packing, "SLICE_BYTES", 3_000)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sliced = packing._sliced(docs, None)
        assert "Exchange hashpartitioning" not in sliced._jdf.queryExecution().executedPlan().toString()
        found = sorted(sliced.collect())
        monkeypatch.setattr(packing, "MOST_BEGINS", 0)
        assert sorted(packing._sliced(docs, None).collect()) == found
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len({r["slice"] for r in found}) > 3


def test_round_robin_follows_the_shares():
    queues = {s: packing.deque((n, 700) for n in range(300)) for s in ("a", "b")}
    served = list(packing.round_robin(queues, {"a": 0.75, "b": 0.25}, {}, 2048))
    first = served[:len(served) // 3]
    share = sum(n for s, _, _, n in first if s == "a") / sum(n for *_, n in first)
    assert abs(share - 0.75) < 0.02
