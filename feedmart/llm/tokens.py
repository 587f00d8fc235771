"""Token ids of whole texts, encoded word by word with a cache.

Natural text repeats its words, so a tokenizer that never joins characters
across white space needs to see every distinct word only once per task
process. Tokenizers that do look across white space encode whole texts.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Id appended to every document.
END_ID = 1
#: Words and parts of words kept per process: about 180 bytes each, so 80 MB.
CACHE_WORDS = 450_000
#: Of those, how many stay when the cache is full. Frequent words come early in it.
KEPT_WORDS = 150_000
#: Texts whose unseen words are encoded together.
GROUP = 200
#: Letters with ordinary punctuation around them: encoded as separate parts.
PUNCTUATION = b""".,;:!?"()#$%&*"""
AFFIXED = re.compile(r"""([.,;:!?"()#$%&*]*)([^\W\d_]+)([.,;:!?"()#$%&*]*)""")
PROBES = ("One two", "a  b\nc", "It's 'twas", "x, (Y) z!", "42 7a _b", "É é ß", "Don't. “Quote”")

LETTERS = ("a", "the", "encoding", "zqxjk", "été", "straße")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with one tokenizer file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = all(
            self._whole(t) == b"".join(self._whole(w) for w in t.split()) for t in PROBES)
        self.by_part = self.by_word and all(
            self._whole(w) == b"".join(self._whole(p.lower()) for p in m.groups())
            for t in PROBES for w in t.split() if (m := AFFIXED.fullmatch(w)))
        self.folds_case = self.by_word and all(
            self._whole(t) == self._whole(t.lower()) for t in PROBES)
        # Plain lower-case letters need no normalising: only the vocabulary part runs.
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = None
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False,
                                                              use_regex=False)
        self.plain_letters = self.by_part and self._encode_all(self.letters, LETTERS) == [
            self._whole(w) for w in LETTERS]
        self.words: dict[bytes, bytes] = {b"": b""}

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    @staticmethod
    def _encode_all(tokenizer: Tokenizer, parts: Sequence[str]) -> list[bytes]:
        encoding = tokenizer.encode(parts, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoding.ids, dtype="<u4").tobytes()
        ends = 4 * np.searchsorted(np.array(encoding.word_ids, dtype=np.int64),
                                   np.arange(len(parts)), side="right")
        ends = ends.tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]

    def _learn(self, words: list[bytes]) -> None:
        known, split, plain, other = self.words, [], set(), set()
        for word in words:
            core = word.strip(PUNCTUATION) if self.plain_letters else b""
            if core.isalpha() and core.islower():  # ASCII letters, by far the most words
                if core not in known:
                    plain.add(core)
                if len(core) == len(word):
                    continue
                start = word.index(core)
                around = word[:start], word[start + len(core):]
                split.append((word, (around[0], core, around[1])))
                other.update(p for p in around if p not in known)
                continue
            text = word.decode()
            # A final sigma depends on what follows; a letter whose small form is longer (İ)
            # ends in a combining mark, which joins the punctuation behind it.
            match = AFFIXED.fullmatch(text) if self.by_part and "Σ" not in text and len(text.lower()) == len(text) else None
            parts = [p.lower() for p in match.groups() if p] if match else [text]
            split.append((word, [p.encode() for p in parts]))
            for part, key in zip(parts, split[-1][1]):
                if key not in known:
                    simple = self.plain_letters and part.isalpha() and unicodedata.is_normalized("NFC", part)
                    (plain if simple and part == part.lower() else other).add(key)
        for tokenizer, parts in ((self.letters, list(plain)), (self.tokenizer, list(other))):
            if parts:
                known.update(zip(parts, self._encode_all(tokenizer, b" ".join(parts).decode().split(" "))))
        for word, parts in split:
            known[word] = b"".join([known[p] for p in parts])

    def _split(self, text: str) -> list[bytes]:
        raw = text.encode()
        # Composed capitals (a letter and a combining mark, U+0300 to U+036F) and
        # special tokens keep their case: folding first would change their ids.
        if self.folds_case and not (b"\xcc" in raw or b"\xcd" in raw or b"<|" in raw):
            raw = raw.lower()
        return raw.split()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of every text, in order; a missing text has none."""
        if not self.by_word:
            yield from (self._whole(t) if t else b"" for t in texts)
            return
        for first in range(0, len(texts), GROUP):
            split = [self._split(t or "") for t in texts[first:first + GROUP]]
            distinct = set().union(*split)
            missing = [w for w in distinct if w not in self.words]
            if len(self.words) + len(missing) > CACHE_WORDS:
                self.words = dict(islice(self.words.items(), KEPT_WORDS))
                missing = [w for w in distinct if w not in self.words]
            if missing:
                self._learn(missing)
            for words in split:
                yield b"".join([self.words[w] for w in words])


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per tokenizer file and process."""
    return WordEncoder(path)
