"""Token ids of whole texts, with the ids of repeated words remembered."""

from __future__ import annotations

import os
import re
import struct

import numpy as np
from tokenizers import Tokenizer

REMEMBERED = 800_000
# New pieces that are encoded as one text.
JOINED = 5_000
PIECE = re.compile(r"\s*\S+|\s+")
# Python counts these control characters as white space, the tokenizer does not.
SEPARATORS = re.compile("[\x1c-\x1f]")
_OPEN: dict[str, TextEncoder] = {}


class TextEncoder:
    """Encodes whole texts with a byte-level BPE tokenizer file, without special tokens.

    A byte-level BPE never joins white space to the character before it. A
    text can thus be cut before every run of white space without changing its
    ids, and each piece is encoded once and remembered.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        # Pieces met since the memory was last halved, and those met before that.
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        # A byte-level vocabulary writes each byte as one character.
        words = self._tokenizer.get_vocab(with_added_tokens=True)
        self._bytes = np.zeros(max(words.values(), default=0) + 1, np.int64)
        self._bytes[list(words.values())] = [len(word) for word in words]

    def encode(self, texts: list[str | None], end_id: int) -> list[np.ndarray]:
        """The ids of each text followed by ``end_id``; a null text counts as empty."""
        pieces = [_pieces(text) if text else [] for text in texts]
        if len(self._known) > REMEMBERED // 2:
            self._older, self._known = self._known, {}
        new = []
        for piece in set().union(*pieces).difference(self._known):
            known = self._older.get(piece)
            if known is None:
                new.append(piece)
            else:
                self._known[piece] = known
        self._learn(new)
        end = np.array([end_id], "<u4").tobytes()
        return [np.frombuffer(b"".join(map(self._known.__getitem__, own)) + end, "<u4") for own in pieces]

    def _learn(self, new: list[str]) -> None:
        joined, alone = [], []
        for piece in new:
            (joined if piece[0] in " \n\t\r" and not piece[-1].isspace() else alone).append(piece)
        for at in range(0, len(joined), JOINED):
            alone += self._learn_joined(joined[at : at + JOINED])
        for piece, found in zip(alone, self._tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
            self._known[piece] = struct.pack(f"<{len(found.ids)}I", *found.ids)

    def _learn_joined(self, pieces: list[str]) -> list[str]:
        """Encode pieces as one text and cut its ids where the pieces end; returns the pieces if that fails."""
        found = self._tokenizer.encode_batch_fast(["".join(pieces)], add_special_tokens=False)[0]
        ids = np.array(found.ids, "<u4")
        ends = np.cumsum(self._bytes[ids])
        wanted = np.cumsum([len(piece.encode()) for piece in pieces])
        last = np.searchsorted(ends, wanted)
        if last[-1] != len(ids) - 1 or (ends[last] != wanted).any():
            return pieces
        data, start = ids.tobytes(), 0
        for piece, end in zip(pieces, ((last + 1) * 4).tolist()):
            self._known[piece] = data[start:end]
            start = end
        return []


def _pieces(text: str) -> list[str]:
    """Cut before each run of white space."""
    return [text] if SEPARATORS.search(text) else PIECE.findall(text)


def encoder(path: str) -> TextEncoder:
    """One encoder per tokenizer file and Python worker."""
    if path not in _OPEN:
        _OPEN[path] = TextEncoder(path)
    return _OPEN[path]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
