"""Byte-level BPE token ids of texts."""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from typing import NamedTuple

import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k"

# How the vocabulary's tokenizer cuts a text before it merges bytes. Looking
# ahead matters only where white space meets white space; texts without such a
# place are cut by the second pattern, which gives the same pieces faster.
_PIECES = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
_FULL = _PIECES + r"|\s+(?!\S)|\s+"
_PLAIN = _PIECES + r"|\s"
_WIDE_SPACE = re.compile(r"\s\s")
# Looking ahead from white space this long could exhaust the stack; the slower tokenizer bears it.
_ENDLESS_SPACE = re.compile(r"(?<!\s)\s{10000}")


class Vocabulary(NamedTuple):
    ranks: bytes  # a line for each token: its bytes in base 64 and its id
    added: dict[str, int]  # strings that are one token wherever they occur, with their ids
    tokenizer: str  # the tokenizer's own file


def read_vocabulary(folder: str | None = None) -> Vocabulary:
    """The vocabulary in ``folder`` (by default the one that TOKENIZER_DIR names).

    Its ranks are in a ``.tiktoken`` file, its added tokens in a ``.json`` file.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path + ".tiktoken", "rb") as f:
        ranks = f.read()
    with open(path + ".json", encoding="utf-8") as f:
        tokenizer = f.read()
    added = json.loads(tokenizer)["added_tokens"]
    for token in added:
        if token["single_word"] or token["lstrip"] or token["rstrip"]:
            raise ValueError(f"added token {token['content']!r} depends on the text around it")
    return Vocabulary(ranks, {token["content"]: token["id"] for token in added}, tokenizer)


class Encoder:
    """Encodes texts with a vocabulary; added tokens are read from text like any other."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocabulary.ranks.splitlines())
        }
        self._full, self._plain = (
            tiktoken.Encoding(
                "byte-bpe", pat_str=cut, mergeable_ranks=ranks, special_tokens={}
            ).encode_ordinary
            for cut in (_FULL, _PLAIN)
        )
        self._tokenizer = vocabulary.tokenizer
        self._added = vocabulary.added
        # Where several could start, the longest counts. Without any, nothing matches.
        longest = sorted(self._added, key=len, reverse=True)
        self._cut = re.compile(f"({'|'.join(map(re.escape, longest)) or '(?!)'})")

    def encode(self, text: str) -> array:
        """The ids of ``text`` as an array of unsigned 32-bit integers."""
        if _ENDLESS_SPACE.search(text):
            if isinstance(self._tokenizer, str):
                self._tokenizer = Tokenizer.from_str(self._tokenizer)
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids)
        ids = array("I")
        for part in self._cut.split(text):
            if part in self._added:
                ids.append(self._added[part])
            else:
                cut = self._full if _WIDE_SPACE.search(part) else self._plain
                ids.extend(array("I", cut(part)))
        return ids
