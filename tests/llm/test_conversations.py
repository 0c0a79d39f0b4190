"""Chat formatting and the prefix trie on small rows made up for the test, against plain Python."""

import hashlib
import random

import pytest
import tiktoken

from ledgerlake.llm import chat_format
from ledgerlake.llm.byte_pairs import SPLIT, default_ranks, read_ranks
from ledgerlake.llm.chat_format import MARKS, chat_digests, escaped, format_chats, unescaped
from ledgerlake.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, part string, ids int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def first(value):
    """Sort key that puts nulls first."""
    return (value is not None, value)


@pytest.fixture(scope="module")
def chats():
    """Made-up chats with nulls, repeated rows, mark names and a very long text."""
    draw = random.Random(4)
    words = ["</turn>", "<\\says>", "\\", "<answers>", "hi", "über", "\n", " ", "<turn", "<", "日本", "<\\\\turn>"]
    rows = [(c, t, draw.choice(["user", "assistant", None, "<says>", "system"]),
             draw.choice([None, "", "".join(draw.choices(words, k=9))]), "x", 1)
            for c in range(40) for t in range(draw.randrange(1, 6))]
    rows += [rows[3], (None, 1, "user", "no id", None, None), (41, None, "assistant", "first", None, None),
             (41, 0, "assistant", "a" * 300_000, None, None), (41, 0, "assistant", None, None, None)]
    return rows


def test_chats_read_back(spark, chats):
    found = {r["conv_id"]: r for r in chat_digests(format_chats(spark.createDataFrame(chats, SCHEMA))).collect()}
    assert set(found) == {r[0] for r in chats}
    for conv_id, row in found.items():
        turns = sorted((r[1:4] for r in chats if r[0] == conv_id), key=lambda r: tuple(map(first, r)))
        learned = "".join(text or "" for _, role, text in turns if role == "assistant")
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == sha("".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), sha(learned))
    assert chat_digests(format_chats(spark.createDataFrame([], SCHEMA))).collect() == []


def test_chat_tokens_are_those_of_their_segments(spark):
    ranks = read_ranks(default_ranks())
    plain = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = [(1, 0, "user", "Who?", "", 0), (1, 1, "assistant", "It says </turn> here", "", 0)]
    row = format_chats(spark.createDataFrame(rows, SCHEMA)).first()
    turn, says, answers, end = range(max(ranks.values()) + 1, max(ranks.values()) + 5)
    question, answer = plain.encode_ordinary("Who?"), plain.encode_ordinary("It says <\\/turn> here")
    ids = [turn, *plain.encode_ordinary("user"), says, *question, end,
           turn, *plain.encode_ordinary("assistant"), answers, *answer, end]
    assert row["ids"] == ids
    assert row["text"] == "<turn>user<says>Who?</turn>\n<turn>assistant<answers>It says <\\/turn> here</turn>\n"
    assert row["loss_mask"] == [False] * (len(ids) - len(answer) - 1) + [True] * len(answer) + [False]


def test_long_conversations_go_on_in_further_rows(spark):
    rows = [(c, t, "assistant", "word " * 20_000, "", 0) for c in (1, 2) for t in range(9)]
    formatted = format_chats(spark.createDataFrame(rows, SCHEMA))
    sizes = [(r["conv_id"], r["part"], len(r["ids"])) for r in formatted.collect()]
    assert len(sizes) == 6 and max(n for *_, n in sizes) < 2 * chat_format.PART_TOKENS
    assert {r["n_turns"] for r in chat_digests(formatted).collect()} == {9}


def test_escaping_is_reversible_and_leaves_no_mark():
    draw = random.Random(1)
    for _ in range(3_000):
        text = "".join(draw.choices(["<", "\\", "/", "turn>", "says>", "answers>", "x"], k=8))
        assert unescaped(escaped(text)) == text
        assert not any(mark.strip() in escaped(text) for mark in MARKS)


def brute_trie(turns, ids):
    """Every distinct prefix and its figures, from lists of whole conversations."""
    convs = {i: [] for i in ids if i is not None}
    for conv_id, _, role, text, *_ in turns:
        if conv_id is not None:
            convs.setdefault(conv_id, []).append((role or "", text or ""))
    nodes = {tuple(turns[:d]) for turns in convs.values() for d in range(len(turns) + 1)}
    members = {n: sorted(c for c, turns in convs.items() if tuple(turns[:len(n)]) == n) for n in nodes}
    rows = set()
    for node in nodes:
        below = [n for n in nodes if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        inner = {n[:-1] for n in nodes if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in members[node] if len(convs[c]) == len(node))
        rows.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                  len(children), sum(n not in inner for n in below), saved, sha(ends)))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_brute_force(spark, seed):
    draw = random.Random(seed)
    turns = [(c * 700 - 9_000, t if t else None, draw.choice(["user", "user", None]), draw.choice(["é", "ab", None]), "", 0)
             for c in range(60) for t in range(draw.randrange(1, 7))]
    turns += [(c, t, "user", "the same", "", 0) for c in range(40_000, 42_500) for t in range(2)]  # very many copies
    ids = [3, 4, turns[0][0], None]
    trie = prefix_trie(spark.createDataFrame([*turns, (None, 1, "user", "no id", "", 0)], SCHEMA),
                       spark.createDataFrame([(i, "x") for i in ids], "conv_id long, path string"))
    rows = [tuple(r) for r in trie.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_trie(turns, ids)


def test_trie_of_nothing_and_of_one_long_conversation(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty).collect() == []
    assert [r["depth"] for r in prefix_trie(empty, spark.createDataFrame([(5,)], "conv_id long")).collect()] == [0]


def test_trie_of_long_conversations_that_branch_late(spark):
    turns = [(c, t, "user", str(c if t >= c else t), "", 0) for c in range(1, 120, 2) for t in range(120)]
    turns += [(1_000 + n, t, "user", str(t), "", 0) for n in range(120) for t in range(n)]  # each goes on from the one before
    ids = [1_000]
    trie = prefix_trie(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(1_000,)], "conv_id long"))
    rows = {tuple(r) for r in trie.collect()}
    convs = {c: [x[3] for x in turns if x[0] == c] for c in {x[0] for x in turns} | set(ids)}
    members = {}
    for c, texts in convs.items():
        for d in range(len(texts) + 1):
            members.setdefault(tuple(texts[:d]), []).append(c)
    assert {(r[0], r[1], r[3]) for r in rows} == {(min(m), len(n), len(m)) for n, m in members.items()}
    root = next(r for r in rows if r[1] == 0)
    assert root[6] == sum((len(m) - 1) * len(n[-1]) for n, m in members.items() if n)
    inner = {n[:-1] for n in members if n}
    assert root[5] == sum(n not in inner for n in members)
