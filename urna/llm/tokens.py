"""Token ids of whole texts from a public tokenizer file.

Byte-level BPE never joins a word with the space after it.  A text can
therefore be cut before every single space that stands between two
non-space characters, and the ids of the pieces are the ids of the text.
Frequent pieces are encoded once per Python worker and then looked up.
"""

from __future__ import annotations

import os
import re

import numpy as np

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Ends each document in the packed and stored outputs.
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

_UNEVEN = re.compile(r"\s\s")
_CUT = re.compile(r"(?<=\S) (?=\S)")
#: Bounds on a worker's memory: pieces kept between batches, and texts encoded on their own.
_REMEMBERED = 600_000
_LONG_TEXT = 1 << 22
_TOGETHER = 2_000


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, kept as bytes."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        # In a byte-level vocabulary, one character of a token stands for one byte of text.
        vocab = self._tokenizer.get_vocab()
        self._n_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._n_bytes[list(vocab.values())] = [len(t) for t in vocab]
        self._known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces, each with the space before it, many in one call."""
        for i in range(0, len(pieces), _TOGETHER):
            some = pieces[i : i + _TOGETHER]
            ids = self._ids(" " + " ".join(some))
            ends = np.cumsum([len(p.encode()) + 1 for p in some])
            cuts = np.searchsorted(np.cumsum(self._n_bytes[ids]), ends) + 1
            raw, begin = ids.tobytes(), 0
            for piece, end in zip(some, (4 * cuts).tolist()):
                self._known[piece] = raw[begin:end]
                begin = end

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        firsts, rests = [], []
        for text in texts:
            if not text or len(text) > _LONG_TEXT or any(s in text for s in self._special):
                pieces = [text or ""]
            elif _UNEVEN.search(text) or text[0].isspace() or text[-1].isspace():
                pieces = _CUT.split(text)
            else:
                pieces = text.split(" ")
            firsts.append(pieces.pop(0))
            rests.append(pieces)
        known = self._known
        self._learn(list(set().union(*rests).difference(known)))
        out = []
        for first, rest in zip(firsts, rests):
            ids = self._ids(first).tobytes() if first else b""
            out.append(ids + b"".join(map(known.__getitem__, rest)))
        return out


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
