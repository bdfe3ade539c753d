"""Tokenizer encoding of whole texts, with each distinct word encoded once per worker.

Both public tokenizer kinds used here (byte-level and word-level BPE) split a text
before any run of white space that follows other text, so a text's ids are the ids
of its chunks (white space plus the word after it) joined. Most chunks of a corpus
are repeated, so a worker keeps a bounded memory of chunks it has encoded. Most new
chunks are a plain word, perhaps with punctuation behind it: these go straight to the
tokenizer's model, as preparing them takes longer than encoding them.
"""

from __future__ import annotations

import os
import re
from array import array

# Characters that the tokenizers' own patterns treat as white space.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
CHUNK = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

# A chunk that is a word of Latin letters with ASCII punctuation behind it. Both tokenizers
# split between the two and nowhere else. The letter left out becomes two in lower case.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f"
PLAIN_WORD = re.compile(f"([{WHITE_SPACE}]*)([{LETTERS}]+)([!-/:-@\\[-`{{-~]*)")

# Chunks a worker remembers; at about 200 bytes each this stays near 200 MB.
MEMORY = 1_000_000


class ChunkEncoder:
    """Encodes texts with a tokenizer file; ids come as little-endian uint32 bytes.

    The ids are those of a plain call of the tokenizer without added special tokens: where a
    text itself holds the name of a special token, that token's id stands for it.
    """

    def __init__(self, tokenizer_path: str, memory: int = MEMORY):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.marks = {token.content[:2] for token in self.tokenizer.get_added_tokens_decoder().values()}
        self.memory = memory
        self.known: dict[str, bytes] = {}
        self.model = self.tokenizer.model
        self.drops_space, self.lowers = (self._whole(x) == self._whole("a") for x in (" a", "A"))
        in_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        characters = [chr(c) for c in range(32, 0x180) if c < 127 or re.match(f"[{LETTERS}]", chr(c))]
        self.alphabet = {ord(c): in_bytes.pre_tokenize_str(c)[0][0] for c in characters}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _part(self, part: str) -> bytes:
        """Ids of a word or of punctuation that the tokenizer does not split."""
        if part not in self.known:
            self.known[part] = array("I", [token.id for token in self.model.tokenize(part.translate(self.alphabet))]).tobytes()
        return self.known[part]

    def _learn(self, chunks: list[str]) -> None:
        others = []
        for chunk in chunks:
            plain = PLAIN_WORD.fullmatch(chunk)
            if not plain or not (self.drops_space or plain[1] in ("", " ")):
                others.append(chunk)
                continue
            space, word, punctuation = plain.groups()
            word = ("" if self.drops_space else space) + (word.lower() if self.lowers else word)
            self.known[chunk] = self._part(word) + self._part(punctuation) if punctuation else self._part(word)
        for start in range(0, len(others), 10_000):
            some = others[start : start + 10_000]
            for chunk, encoding in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[chunk] = array("I", encoding.ids).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text in order; a null text has none."""
        named = [bool(text) and any(mark in text for mark in self.marks) for text in texts]
        parts = [CHUNK.findall(text) if text and not special else [] for text, special in zip(texts, named)]
        if len(self.known) > self.memory:
            self.known.clear()
        known = self.known
        self._learn(list({chunk for part in parts for chunk in part if chunk not in known}))
        return [
            self._whole(text) if special else b"".join([known[chunk] for chunk in part])
            for text, special, part in zip(texts, named, parts)
        ]


_encoders: dict[str, ChunkEncoder] = {}


def encoder(tokenizer_path: str) -> ChunkEncoder:
    """This process's encoder for a tokenizer file, kept between tasks."""
    if tokenizer_path not in _encoders:
        _encoders[tokenizer_path] = ChunkEncoder(tokenizer_path)
    return _encoders[tokenizer_path]

