"""Chat transcripts as token sequences with a loss mask.

Roles and texts are encoded one by one, as ordinary text, and put together with
reserved ids from beyond the vocabulary. So no text can make a mark, and no token
spans one. Where the loss counts follows from the marks by a prefix sum. The same
sequence is also written as text, in which marks have names. Texts that contain such a
name get a backslash inside it, which reading takes out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.byte_pairs import SPLIT, default_ranks, read_ranks

#: Names of the marks; their ids follow the vocabulary's in this order.
MARKS = ("<turn>", "<says>", "<answers>", "</turn>\n")
TURN, SAYS, ANSWERS, END = range(4)
PART_TOKENS = 65_536  #: a longer conversation goes on in further rows
_NAME = r"<(\\*)(/?turn>|says>|answers>)"


def escaped(text: str) -> str:
    """The text with one more backslash inside each name of a mark."""
    return re.sub(_NAME, r"<\\\1\2", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)(/?turn>|says>|answers>)", r"<\1\2", text)


class ChatCoder:
    """Encodes segments and tells ids of text from marks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.first_mark = max(ranks.values()) + 1
        self.encoding = tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.roles = lru_cache(maxsize=1_000)(self.encoding.encode_ordinary)

    def turn(self, role: str, text: str, learned: bool) -> list[int]:
        mark = self.first_mark
        return [mark + TURN, *self.roles(role), mark + (ANSWERS if learned else SAYS),
                *self.encoding.encode_ordinary(text), mark + END]

    def loss_mask(self, ids: np.ndarray) -> np.ndarray:
        """True for the text of learned turns: after their mark and before the end."""
        steps = (ids == self.first_mark + ANSWERS).astype(np.int8)
        ends = np.flatnonzero(ids == self.first_mark + END)
        opened = np.cumsum(steps)
        steps[ends] = -np.diff(opened[ends], prepend=0)
        return (np.cumsum(steps) - (ids == self.first_mark + ANSWERS)).astype(bool)

    def turns(self, ids: np.ndarray, mask: np.ndarray) -> Iterator[tuple[str, str, str]]:
        """Role, text and the part of the text under the mask of every turn, unescaped."""
        marks = np.flatnonzero(ids >= self.first_mark).reshape(-1, 3)
        for start, middle, end in marks.tolist():
            text = unescaped(self.encoding.decode(ids[middle + 1:end].tolist()))
            under = mask[middle + 1:end]
            role = unescaped(self.encoding.decode(ids[start + 1:middle].tolist()))
            learned = text if under.all() else unescaped(self.encoding.decode(ids[middle + 1:end][under].tolist()))
            yield role, text, learned


@lru_cache(maxsize=2)
def chat_coder(path: str) -> ChatCoder:
    """The coder of a rank file, built once per Python process."""
    return ChatCoder(read_ranks(path))


def format_chats(turns: DataFrame, ranks: str | None = None, learned: Sequence[str] = ("assistant",)) -> DataFrame:
    """Conversations as ``conv_id, part, ids, loss_mask, text``, ready for training.

    Reads ``conv_id, turn, role, text``; other columns don't matter. Turns follow one
    another by ``turn``, ``role`` and ``text``, nulls first, and each row is a turn,
    repeated ones too. Null roles and texts count as empty, and rows without a
    ``conv_id`` form a conversation of their own. The loss counts for the texts of
    ``learned`` roles alone, not for marks.

    A conversation is one row, or several with rising ``part`` if it has over
    ``PART_TOKENS`` ids. They are cut between turns and stand next to each other, so a
    task never holds more than a part and a turn. ``ranks`` is a file that every
    executor can open. An empty table gives no rows.
    """
    path, answering = ranks or default_ranks(), frozenset(learned)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = chat_coder(path)
        current, part, ids, text, size = None, 0, [], [], 0

        def row() -> pa.RecordBatch:
            whole = np.fromiter(chain.from_iterable(ids), np.int32, size)
            return pa.record_batch({
                "conv_id": pa.array([current], pa.int64()), "part": pa.array([part], pa.int32()),
                "ids": pa.array([whole], pa.list_(pa.int32())),
                "loss_mask": pa.array([coder.loss_mask(whole)], pa.list_(pa.bool_())), "text": pa.array(["".join(text)])})

        for batch in batches:
            done = []
            for conv_id, role, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if ids and (conv_id != current or size >= PART_TOKENS):
                    done.append(row())
                    part = part + 1 if conv_id == current else 0
                    ids, text, size = [], [], 0
                current = conv_id
                role_text, words = escaped(role or ""), escaped(words or "")
                ids.append(coder.turn(role_text, words, role in answering))
                size += len(ids[-1])
                text += [MARKS[TURN], role_text, MARKS[ANSWERS if role in answering else SAYS], words, MARKS[END]]
            yield from pa.Table.from_batches(done).combine_chunks().to_batches() if done else ()
        if ids:
            yield row()

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                        F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        run, "conv_id long, part int, ids array<int>, loss_mask array<boolean>, text string")


def chat_digests(chats: DataFrame, ranks: str | None = None) -> DataFrame:
    """What formatted conversations say when their ids are read back, one row each.

    Takes the result of ``format_chats`` as it is, with the parts of a conversation next
    to each other. Returns ``conv_id, n_turns, turns_sha256`` (over role, line break, text
    and line break of each turn), ``loss_chars, loss_sha256`` (over the texts under the
    loss mask, with nothing between them) and ``formatted_chars``. Comparing these with
    the source shows that nothing was lost or added.
    """
    path = ranks or default_ranks()
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, state = chat_coder(path), None
        for batch in batches:
            done = []
            for i, (conv_id, part) in enumerate(zip(batch.column("conv_id").to_pylist(), batch.column("part").to_pylist())):
                if part == 0:
                    if state:
                        done.append(result(state))
                    state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids, mask = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("ids", "loss_mask"))
                for role, text, learned in coder.turns(ids, mask):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                    state[3] += len(learned)
                    state[4].update(learned.encode())
                state[5] += len(batch.column("text")[i].as_py())
            if done:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*done), kinds)], columns)
        if state:
            yield pa.record_batch([pa.array([c], k) for c, k in zip(result(state), kinds)], columns)

    def result(state: list) -> list:
        return [s.hexdigest() if hasattr(s, "hexdigest") else s for s in state]

    return chats.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long")
