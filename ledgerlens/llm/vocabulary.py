"""Encoding texts with a byte-pair tokenizer, each distinct word once.

Byte-pair tokenizers cut a text into short pieces first and merge bytes only
inside a piece. A space before a visible character always starts a new
piece, so a text can be cut there and every part encoded by itself. Words
repeat, so remembering their ids saves most of the merging. Texts in plain
Western letters are cut into the tokenizer's own pieces by a pattern, if one
here cuts as the tokenizer does.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

# A space before a visible ASCII character or a Latin letter with a mark.
_CUT = re.compile(r" (?=[!-~À-ɏ])")
# Letters, then signs other than apostrophes: two pieces for every tokenizer here.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

# The pieces of two kinds of tokenizers in texts without other characters than those of _OTHER:
# with the space before each, and without white space and with single digits.
_PIECES = (
    re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[!-/:-@\[-`{-~]+|[ \n]+(?![^ \n])|[ \n]+"),
    re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|'(?:[stmd]|re|ve|ll)|[0-9]|[!-/:-@\[-`{-~]+"),
)
_OTHER = re.compile(r"[^\n -~À-ÖØ-öø-ÿ]")
_PROBE = "I'll say: it's 20 or 3a's\n\n  (x).  'D'd Ünï--co_de {12}  \n (b) "


def byte_characters() -> list[str]:
    """One printable character per byte: itself where printable, else the next unused one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Pieces(dict):
    """Ids of the pieces that ``cut`` finds in plain texts; a new piece is merged when first asked for."""

    def __init__(self, model, letters: dict[int, str], cut: re.Pattern, lower: bool):
        super().__init__()
        self.merge, self.letters, self.cut, self.lower, self.held = model.tokenize, letters, cut.findall, lower, 0
        self.space, self.line_break = letters[ord(" ")], letters[ord("\n")]

    def __missing__(self, piece: str) -> bytes:
        if piece.isascii():
            spelled = piece.replace(" ", self.space).replace("\n", self.line_break)
        else:
            spelled = piece.encode().decode("latin-1").translate(self.letters)
        self[piece] = ids = array("I", [t.id for t in self.merge(spelled)]).tobytes()
        self.held += len(piece) + len(ids)
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        ids, cut = self.__getitem__, self.cut
        return [b"".join(map(ids, cut(t.lower() if self.lower else t))) for t in texts]


class WordEncoder:
    """Ids of whole texts, as little-endian unsigned 32-bit integers.

    ``limit`` bounds the bytes of words and ids that are remembered; beyond
    it the memory starts afresh, which changes speed only.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int = 24_000_000):
        self.tokenizer, self.limit = tokenizer, limit
        self.model, self.letters = tokenizer.model, dict(enumerate(byte_characters()))
        # What the tokenizer makes of a space and of capitals before it merges bytes.
        self.space = tokenizer.pre_tokenizer.pre_tokenize_str(" a")[-1][0][:-1]
        self.lower = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A") == "a"
        self.line_break = array("I", tokenizer.encode("\n", add_special_tokens=False).ids).tobytes()
        normal = tokenizer.normalizer.normalize_str(_PROBE) if tokenizer.normalizer else _PROBE
        cuts = [spelled for spelled, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        probe = _PROBE.lower() if self.lower else _PROBE
        # The pattern that cuts as the tokenizer does, if one of them does.
        self.cut = next((p for p in _PIECES if cuts == [self._spelled(x) for x in p.findall(probe)]), None)
        self._forget()

    def _spelled(self, piece: str) -> str:
        return piece.encode().decode("latin-1").translate(self.letters)

    def _forget(self) -> None:
        self.first: dict[str, bytes] = {}
        self.after_space: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.whole = Pieces(self.model, self.letters, self.cut, self.lower) if self.cut else None
        self.held = 0

    def _piece(self, piece: str, lead: str) -> bytes:
        """Ids of one piece, merged without the steps before."""
        known = self.pieces.get(lead + piece)
        if known is None:
            spelled = piece if piece.isascii() else self._spelled(piece)
            known = self.pieces[lead + piece] = array("I", [t.id for t in self.model.tokenize(lead + spelled)]).tobytes()
            self.held += len(piece) + len(known)
        return known

    def _plain(self, part: str, space: str) -> bytes | None:
        """Ids of words with signs behind them, on one or more lines; None for anything else."""
        out = []
        for i, line in enumerate(part.split("\n")):
            if not (plain := _PLAIN.fullmatch(line)):
                return None
            word, signs = plain.groups()
            out += [self.line_break, self._piece(word.lower() if self.lower else word, "")] if i else [
                self._piece(word.lower() if self.lower else word, space)
            ]
            if signs:
                out.append(self._piece(signs, ""))
        return b"".join(out)

    def _learn(self, known: dict[str, bytes], new: set[str], lead: str) -> None:
        others = []
        for part in new:
            ids = self._plain(part, self.space if lead else "")
            if ids is None:
                others.append(part)
            else:
                known[part] = ids
                self.held += len(part) + len(ids)
        for part, code in zip(others, self.tokenizer.encode_batch_fast([lead + p for p in others], add_special_tokens=False), strict=True):
            known[part] = ids = array("I", code.ids).tobytes()
            self.held += len(part) + len(ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.held + getattr(self.whole, "held", 0) > self.limit:
            self._forget()
        if self.whole is not None:
            other = [_OTHER.search(t) is not None for t in texts]
            coded = {
                flag: iter(how([t for t, o in zip(texts, other, strict=True) if o is flag]))
                for flag, how in ((False, self.whole.encode), (True, self._by_words))
            }
            return [next(coded[o]) for o in other]
        return self._by_words(texts)

    def _by_words(self, texts: list[str]) -> list[bytes]:
        cut = [_CUT.split(t) for t in texts]
        first, after_space = self.first, self.after_space
        self._learn(first, {c[0] for c in cut if c[0] not in first}, "")
        self._learn(after_space, {p for c in cut for p in c[1:] if p not in after_space}, " ")
        ids = self.after_space.__getitem__
        return [b"".join([self.first[c[0]], *map(ids, c[1:])]) for c in cut]


@lru_cache(maxsize=4)
def file_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept for the life of the worker.

    Strings of special tokens in a text are encoded as ordinary text.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return WordEncoder(tokenizer)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
