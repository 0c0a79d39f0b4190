"""Token ids of whole texts from remembered space-separated chunks.

Byte-level BPE splits a text before every space that precedes a visible
character, so what lies between two such spaces can be encoded alone. Natural
text repeats most of these chunks, and a dictionary answers for the repeats.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Sequence

import numpy as np


class ChunkCache(dict):
    """Maps a chunk to the ids of a space and that chunk, as little-endian 32-bit integers.

    ``encode`` gives the ids of any text; it may as well give other numbers, such as
    one count, that go together in the same way. Chunks over 64 characters are encoded
    each time, and the dictionary starts anew at ``limit`` entries, so memory
    stays bounded on any input.
    """

    def __init__(self, encode: Callable[[str], Sequence[int]], limit: int = 250_000):
        super().__init__()
        self.encode = encode
        self.limit = limit

    def __missing__(self, chunk: str) -> bytes:
        if not chunk or chunk[0].isspace():
            raise ValueError("no boundary before this chunk")
        ids = self._bytes(" " + chunk)
        if len(chunk) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[chunk] = ids
        return ids

    def _bytes(self, text: str) -> bytes:
        ids = self.encode(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def ids(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        first, *rest = text.split(" ")
        try:
            coded = b"".join(map(self.__getitem__, rest))
        except ValueError:
            first, *rest = self._joined([first, *rest])
            coded = b"".join(map(self.__getitem__, rest))
        return np.frombuffer(self._bytes(first) + coded, dtype="<u4")

    @staticmethod
    def _joined(chunks: list[str]) -> list[str]:
        """Chunks again, with those that start with white space put back onto the one before."""
        runs = [[chunks[0]]]
        for chunk in chunks[1:]:
            if not chunk or chunk[0].isspace():
                runs[-1].append(chunk)
            else:
                runs.append([chunk])
        return [" ".join(run) for run in runs]
