"""Token ids of whole texts from a ``tokenizers`` file, remembered word by word.

For tokenizers that drop white space, a text's ids are those of its words in a row. Most words recur, and
each Python process keeps the ids of those it has seen.
"""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

KEPT_WORDS = 600_000  # then the memory starts afresh
KEPT_CHARS = 48       # longer words are forgotten after their batch, so the memory stays below some 200 MB

_loaded: dict[str, "WordIds"] = {}


class WordIds:
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.ids: dict[str, np.ndarray] = {}
        self.tokens = None if self.tokenizer.decoder else \
            [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]

    @classmethod
    def load(cls, path: str) -> "WordIds":
        if path not in _loaded:
            _loaded[path] = cls(path)
        return _loaded[path]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [t.replace("\n", " ").split(" ") for t in texts]
        new = list(set().union(*split).difference(self.ids))
        if len(self.ids) + len(new) > KEPT_WORDS:
            self.ids.clear()
            new = list(set().union(*split))
        for word, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.ids[word] = np.array(e.ids, np.int32).tobytes()
        out = [np.frombuffer(b"".join(map(self.ids.__getitem__, words)), np.int32) for words in split]
        for word in new:
            if len(word) > KEPT_CHARS:
                del self.ids[word]
        return out

    def decode(self, ids: np.ndarray) -> str:
        if self.tokens is None:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))
