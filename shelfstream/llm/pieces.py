"""Fast exact tokenizing: texts are cut at white space and every distinct piece is encoded once.

A byte-pair tokenizer first cuts a text into pre-tokens, and a pre-token never
reaches from a character that is not white space into white space that follows
it.  Cutting a text there and encoding the parts one by one therefore gives the
ids of the whole text, and parts that recur are looked up instead of encoded.
Pre-tokens also end between a Latin letter and an ASCII mark or digit, which
lets a piece that was not seen before be put together from a known word and
what follows it.  Words that are new in a text are encoded together, because a
call of the tokenizer costs more than a word in it.  This holds for tokenizers whose pre-tokenizer has that property, among them the
usual byte-level and word-end BPE vocabularies.
"""

from __future__ import annotations

import gc
import os
import re
import sys
from array import array
from itertools import filterfalse
from types import ModuleType

import numpy as np

#: Characters with the Unicode property White_Space, as in a regular expression's class.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Pieces that a worker process keeps before it starts anew, and the longest piece worth keeping: together they bound
#: it to some 200 MB.  Most pieces never recur, and the frequent ones are soon learned again.
MAX_PIECES, MAX_PIECE_CHARS = 1_000_000, 48
#: New words that are encoded in one call.
JOINED_WORDS = 100
#: A part that ends with a pre-token wherever it starts a piece: a word before a mark, digit or line end, marks before
#: a line end, or one line end.  (İ is no such letter: its lower case ends with a mark.)  No part ends inside a
#: mark-enclosed special string.
PART = re.compile(f" ?[A-Za-zÀ-ÖØ-öø-įı-ɏ]+(?=[\\n!-@\\[-`{{-~])|[!-@\\[-`{{-~]+(?=\\n)|\\n(?=[^{WHITE}])").match


def parts(piece: str) -> list[str]:
    """``piece`` cut into parts that can be encoded one by one."""
    found, at = [], 0
    while part := PART(piece, at):
        found.append(part[0])
        at = part.end()
    return [*found, piece[at:]]


class Pieces(dict):
    """What ``encode`` gives for ``before + piece``, computed when first asked for."""

    def __init__(self, encode, before: str, known=()):
        super().__init__(known)
        self.encode, self.before = encode, before

    def __missing__(self, piece: str):
        found = self.encode(self.before + piece)
        if len(piece) <= MAX_PIECE_CHARS:
            self[piece] = found
        return found


class TextEncoder:
    """Looks up the pieces of a text; ``encode``, a :class:`PieceTokenizer`, gives what is wanted of a piece's ids."""

    def __init__(self, encode, known=()):
        self.encode, self.known = encode, known
        self.start_anew()
        self.wide_gap = re.compile(f"[{WHITE}] ").search
        self.split = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+").findall

    def start_anew(self) -> None:
        self.after_space = Pieces(self.by_parts, " ", self.known)
        self.whole = Pieces(self.by_parts, "")

    def learn(self, pieces: set[str]) -> None:
        """Encode the words that new pieces, each after a space, consist of or begin with, then put the latter together."""
        known, words, longer = self.after_space, set(), []
        for piece in filterfalse(known.__contains__, pieces):
            if len(piece) <= MAX_PIECE_CHARS:
                part = PART(" " + piece)
                if part and part[0][0] == " ":
                    longer.append((piece, part.end() - 1))
                    piece = piece[:part.end() - 1]
                words.add(piece)
        new = list(filterfalse(known.__contains__, " ".join(words).split()))
        for at in range(0, len(new), JOINED_WORDS):
            some = new[at:at + JOINED_WORDS]
            known.update(zip(some, self.encode.words(some), strict=True))
        known.update([(piece, known[piece[:end]] + self.whole[piece[end:]]) for piece, end in longer])

    def by_parts(self, piece: str):
        """The value of a new piece, from those of its parts when it has several."""
        first, *rest = parts(piece)
        if not rest:
            return self.encode(piece)
        found = [self.after_space[first[1:]] if first[0] == " " else self.whole[first], *map(self.whole.__getitem__, rest)]
        return sum(found) if isinstance(found[0], int) else b"".join(found)

    def __call__(self, text: str | None) -> list:
        """One value per piece, in order; none for a null or empty text."""
        if not text:
            return []
        if len(self.after_space) + len(self.whole) > MAX_PIECES + len(self.known):
            self.start_anew()
        if self.wide_gap(text):
            return list(map(self.whole.__getitem__, self.split(text)))
        first, *rest = text.split(" ")
        self.learn(set(rest))
        return [self.whole[first], *map(self.after_space.__getitem__, rest)]


def tokenizer_path(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_as_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()


class PieceTokenizer:
    """What ``value`` makes of a text's ids, which the ``tokenizers`` library gives for a .json file.

    Each worker loads the file from ``path``, which every machine must have.
    """

    def __init__(self, path: str, value=ids_as_bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.encode, self.value = Tokenizer.from_file(path).encode, value

    def __call__(self, text: str):
        return self.value(self.encode(text, add_special_tokens=False).ids)

    def words(self, words: list[str]) -> list:
        """The value of each word after a space; words hold no white space."""
        found = self.encode(" " + " ".join(words), add_special_tokens=False)
        ids = found.ids
        starts = np.fromiter((start for start, _ in found.offsets), np.int64, len(ids))
        cuts = np.searchsorted(starts, np.cumsum([0, *(len(word) + 1 for word in words)])).tolist()
        return [self.value(ids[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def worker_encoder(name: str, make) -> TextEncoder:
    """The worker process's encoder of this name, made by its first task and kept for all later ones.

    It hangs on a module of its own, because functions that are shipped to
    workers by value bring fresh module variables with every task.
    """
    kept = vars(sys.modules.setdefault("_text_encoders", ModuleType("_text_encoders")))
    if name not in kept:
        kept[name] = make()
    return kept[name]


def free_encoders() -> None:
    """Give back the memory of the worker process's encoders; tasks that don't tokenize call this when they need much."""
    if sys.modules.pop("_text_encoders", None):
        gc.collect()


def ids_encoder(path: str) -> TextEncoder:
    """The encoder that gives the ids of a tokenizer file's pieces."""
    return worker_encoder(f"ids {path}", lambda: TextEncoder(PieceTokenizer(path)))
