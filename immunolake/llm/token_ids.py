"""Token ids of whole texts, with the ids of frequent words remembered."""

from __future__ import annotations

import os

import numpy as np

# Words remembered by a Python worker before it starts afresh.
REMEMBERED_WORDS = 500_000


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TokenIds:
    """Encodes texts as little-endian unsigned 32-bit ids.

    A byte-level BPE never merges across a single space between two words, so a
    text is cut there and every distinct word is encoded once. Texts with runs
    of white space, which the tokenizer groups, are encoded whole."""

    _loaded: dict[str, TokenIds] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has the other cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.wide = self.tokenizer.get_vocab_size() > 1 << 16
        # Ids whose text starts with a space, written as this letter in the vocabulary.
        self.opens_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.opens_word[[i for t, i in self.tokenizer.get_vocab().items() if t[0] == "\u0120"]] = True
        self.words: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> TokenIds:
        """The encoder of this worker process for a tokenizer file."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4")
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _remember(self, new: list[str]) -> None:
        """Encode distinct words, some at a time, and part their ids."""
        groups = [new[i:i + 30] for i in range(0, len(new), 30)]
        encoded = self._ids([" " + " ".join(g) for g in groups])
        starts = self.opens_word[np.concatenate([*encoded, np.zeros(0, "<u4")])]
        at = 0
        for group, ids in zip(groups, encoded):
            cuts = np.flatnonzero(starts[at:at + len(ids)]).tolist()
            at += len(ids)
            if len(cuts) != len(group):
                self.words.update((w, i.tobytes()) for w, i in
                                  zip(group, self._ids([f" {w}" for w in group])))
                continue
            raw = ids.tobytes()
            for word, i, j in zip(group, cuts, [*cuts[1:], len(ids)]):
                self.words[word] = raw[4 * i:4 * j]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, each as one byte string."""
        return [ids for i in range(0, len(texts), 100) for ids in self._encode(texts[i:i + 100])]

    def _encode(self, texts: list[str]) -> list[bytes]:
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        words, out = self.words, [b""] * len(texts)
        cut = [text.split(" ") for text in texts]
        new = set().union(*[set(parts[1:]).difference(words) for parts in cut])
        # A cut beside other white space would change the ids: those have no entry.
        self._remember([w for w in new if w and not (w[0].isspace() or w[-1].isspace())])
        heads, whole = [], []
        for i, parts in enumerate(cut):
            try:
                out[i] = b"".join(map(words.__getitem__, parts[1:]))
                (whole if len(parts) > 1 and parts[0][-1:].isspace() else heads).append(i)
            except KeyError:
                whole.append(i)
        for i, ids in zip(heads, self._ids([cut[i][0] for i in heads])):
            out[i] = ids.tobytes() + out[i]
        for i, ids in zip(whole, self._ids([texts[i] for i in whole])):
            out[i] = ids.tobytes()
        return out
