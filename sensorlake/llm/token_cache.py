"""Token ids of whole texts, the same as the tokenizer gives but faster.

Byte-level vocabularies encode Latin texts whole, by merge ranks.  All other texts go word by word: the tokenizers
used here never merge across the start of a word, so the ids of a text are the ids of its words in a
row.  Each worker process keeps the ids of recent words; new ones go to the tokenizer in one batch.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from unicodedata import is_normalized

_MAX_WORDS = 300_000
# None of these characters is white space.
_BEFORE_SPACED_WORD = re.compile(r"(?= [!-~\u00a1-\u167f])")
# Up to here, letters, digits and white space are the same in every Unicode version that a split pattern may follow.
_NOT_LATIN = re.compile("[^\0-\u024f]")
# Splitting a run of over a million spaces by pattern overflows the stack; longer texts go word by word.
_LONGEST_WHOLE = 300_000
# How byte-level vocabularies split a text into words.
_BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ENDS_IN_MARKS = re.compile(r"^(.*[A-Za-z0-9])([.,;:!?]+)\Z", re.ASCII | re.DOTALL)


def _byte_letters() -> dict[int, str]:
    """How byte-level tokenizers spell bytes: visible Latin-1 characters as they are, the rest as letters from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in visible)
    return {b: chr(0x100 + n) for n, b in enumerate(others)}


def _whole_text_encoder(path: str, letters: dict[int, str]):
    """Encodes whole texts by ranks, or None unless the file is a plain byte-level one whose ids are in merge order."""
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    split, ids = spec["pre_tokenizer"] or {}, spec["model"]["vocab"]
    if spec["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        return None
    merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        return None
    special = {t["content"] for t in spec["added_tokens"]}
    byte_of = {letters.get(b, chr(b)): b for b in range(256)}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in ids.items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=_BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, equal to encoding each text whole.

    ``drops_space``: the tokenizer drops white space and case, so words are split at white space and ASCII
    words are lower-cased; else a word keeps the single space before it.  A text that holds a control string
    goes to the tokenizer as it is, which gives the string its own id.
    """

    _of: dict[str, "WordEncoder"] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.controls = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.n_ids = self.tokenizer.get_vocab_size()
        self.drops_space = self._ids(["a b"]) == self._ids(["A  b"])
        self.letters = _byte_letters()
        self.whole = _whole_text_encoder(path, self.letters)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> "WordEncoder":
        """One encoder per process and file."""
        if path not in cls._of:
            cls._of[path] = cls(path)
        return cls._of[path]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        known, parts = self.known, {}
        for w in words:
            if w in self.older:
                known[w] = self.older[w]
                continue
            low = w.lower() if self.drops_space and w.isascii() else w
            marks = _ENDS_IN_MARKS.match(low)
            parts[w] = marks.groups() if marks else (low,)
        new = {p for ps in parts.values() for p in ps}.difference(known)
        # A word of letters alone is one unit to the tokenizer and can go straight to its merges.
        plain = self.drops_space
        tokenize, letters, other = self.tokenizer.model.tokenize, self.letters, []
        for p in new:
            word = p if plain or p[:1] != " " else p[1:]
            if not word.isalpha():
                other.append(p)
            elif p.isascii():
                known[p] = array("I", [t.id for t in tokenize(p if plain else p.replace(" ", letters[32]))]).tobytes()
            elif plain and (p != p.lower() or not is_normalized("NFC", p)):
                other.append(p)
            else:
                known[p] = array("I", [t.id for t in tokenize(p.encode().decode("latin-1").translate(letters))]).tobytes()
        known.update(zip(other, self._ids(other)))
        for w, ps in parts.items():
            if w not in known:
                known[w] = b"".join([known[p] for p in ps])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as bytes; NULL counts as empty."""
        held = [i for i, t in enumerate(texts) if t and any(c in t for c in self.controls)]
        if held:
            out = self._encode([None if i in set(held) else t for i, t in enumerate(texts)])
            for i, ids in zip(held, self._ids([texts[i] for i in held])):
                out[i] = ids
            return out
        return self._encode(texts)

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        if self.whole is None:
            return self._by_words(texts)
        wide = [bool(t and (len(t) > _LONGEST_WHOLE or _NOT_LATIN.search(t))) for t in texts]
        others = iter(self._by_words([t for t, w in zip(texts, wide) if w]))
        return [next(others) if w else array("I", self.whole(t or "")).tobytes() for t, w in zip(texts, wide)]

    def _by_words(self, texts: list[str | None]) -> list[bytes]:
        out = []
        for i in range(0, len(texts), 32):
            split = [(t or "").replace("\n", " ").split(" ") if self.drops_space else _BEFORE_SPACED_WORD.split(t or "") for t in texts[i:i + 32]]
            if len(self.known) > _MAX_WORDS:
                # Words not met again since the last time are forgotten.
                self.older, self.known = self.known, {}
            new = set().union(*split).difference(self.known)
            if new:
                self._learn(new)
            get = self.known.__getitem__
            out += [b"".join(map(get, words)) for words in split]
        return out
