"""Token ids of whole texts, with a bounded cache of words.

The tokenizer's own splitting never joins text across a space or a line break, so a
text's ids are its words' ids in order. Most words of a corpus repeat, so each worker
keeps the ids of the words it has seen and sends only new words to the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

CACHED_WORDS = 1_000_000
PUNCTUATION = ".,!?;:*%&$#"


class Learned(dict):
    """What `learn` gives for each key, found out when the key is first looked up."""

    def __init__(self, learn: Callable[[str], bytes]):
        super().__init__()
        self.learn = learn

    def __missing__(self, key: str) -> bytes:
        found = self[key] = self.learn(key)
        return found


class WordEncoder:
    """Encodes texts with a tokenizer file that drops white space and lower-cases.

    Words of Latin letters, with or without punctuation after them, go straight to the
    tokenizer's merge model; all others take its whole path.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core; Spark runs many tasks
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize
        self.raw = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.known = Learned(self._word)
        self.parts = Learned(self._part)  # lower-case words and punctuation

    def _word(self, word: str) -> bytes:
        body = word.rstrip(PUNCTUATION)
        # Below this letter, composed forms and lower case do not depend on the context.
        if not body.isalpha() or not (body.isascii() or max(body) < "\u0130"):
            return self._whole(word)
        if len(body) == len(word):
            return self.parts[body.lower()]
        return self.parts[body.lower()] + self.parts[word[len(body) :]]

    def _part(self, part: str) -> bytes:
        if part[0] in PUNCTUATION:
            return self._whole(part)
        return b"".join([self.raw[t.id] for t in self.merge(part if part.isascii() else self.as_bytes(part)[0][0])])

    def _whole(self, word: str) -> bytes:
        return b"".join([self.raw[i] for i in self.tokenizer.encode(word, add_special_tokens=False).ids])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        for words in (self.known, self.parts):
            if len(words) > CACHED_WORDS:
                words.clear()
        ids = self.known.__getitem__
        return [b"".join(map(ids, (t or "").replace("\n", " ").split(" "))) for t in texts]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process and file."""
    return WordEncoder(path)
