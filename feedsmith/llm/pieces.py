"""Encode texts into the ids of a merge-type SentencePiece model, and decode them.

The model builds tokens by merging neighbours: of all adjacent symbols whose
concatenation is a piece, the best-scored pair merges first, the leftmost one
on a tie.  :class:`PieceCodec` reaches the same tokens without replaying every
merge of a text.  It walks the text with the longest piece an Aho-Corasick
automaton finds at each position, accepts a piece only when re-merging it with
its left neighbour gives those same two pieces, and steps back to a shorter
piece, or to an earlier position, when none fits.  Positions found to lead
nowhere are set in a bit field and never tried again.

Pieces never span a word start, so texts are encoded word by word and each
task remembers the ids of the words it has seen.

Defined results: a null or empty text encodes to the begin and end ids alone
and decodes to an empty text; characters without a piece become their UTF-8
bytes; equal texts always get equal ids.  Other columns pass through.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
BLOCK = 4096
# Entries of each half of what a task remembers, and the longest text kept.
REMEMBERED = 350_000
REMEMBERED_LENGTH = 48


class Remembered(dict):
    """Results of ``make`` by key.  When ``REMEMBERED`` are held they become the
    older half: what is used again comes back, the rest goes at the next turn."""

    def __init__(self, make):
        super().__init__()
        self.make, self.older = make, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class PieceCodec:
    """Exact encoder and decoder of one model, given as the model file's bytes."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        special = {i for i in ids if sp.is_control(i) or sp.is_unknown(i)}
        byte_ids = {int(sp.id_to_piece(i)[1:-1], 16): i for i in ids if sp.is_byte(i)}
        self.ids = {sp.id_to_piece(i): i for i in ids if i not in special and not sp.is_byte(i)}
        self.scores = {piece: sp.get_score(i) for piece, i in self.ids.items()}
        self.begin, self.end = (i.to_bytes(4, "little") for i in (sp.bos_id(), sp.eos_id()))
        self.surfaces = [b"" if i in special else sp.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for value, i in byte_ids.items():
            self.surfaces[i] = bytes([value])
        self.byte_ids = {value: i.to_bytes(4, "little") for value, i in byte_ids.items()}
        self.longest = max(map(len, self.ids))
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                self.automaton.add_word(piece, (1 - len(piece), piece))
        self.automaton.make_automaton()
        # Letters and signs of a word can be encoded apart unless a piece joins them.
        letter, sign = r"[^\W_]", rf"(?:_|[^\w{SPACE}])"
        joining = [re.escape(p) for p in self.ids if re.search(f"{letter}{sign}|{sign}{letter}", p)]
        self.joining = re.compile("|".join(joining) or "(?!)")
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids):
            raise ValueError("a piece spans the start of a word; this model needs whole texts encoded at once")
        self.spaced = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.parted = re.compile(f"{SPACE}*(?:{letter}+|{sign}+)|{SPACE}+")
        self.words = Remembered(lambda word: self.chunk(SPACE + word))
        self.parts = Remembered(self.backtrack)
        self.pairs = Remembered(self.fits)
        self.seams = Remembered(self.edges)
        self.codes = Remembered(self.code)

    def merge(self, text: str) -> list[str]:
        """The tokens of a short text by replaying its merges."""
        symbols = list(text)
        while True:
            best, at = None, -1
            for i in range(len(symbols) - 1):
                score = self.scores.get(symbols[i] + symbols[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return symbols
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]

    def edges(self, piece: str) -> tuple[list, list] | None:
        """What faces the left and the right neighbour while a piece is merged.

        Each side lists (symbol at that edge, score down to which merging must
        go before a merge inside the piece takes it in).  None if merging the
        piece's text does not give the piece.
        """
        symbols, reached = list(piece), float("inf")
        left, right = [], []
        while len(symbols) > 1:
            scores = [self.scores.get(a + b, -float("inf")) for a, b in zip(symbols, symbols[1:])]
            best = max(scores)
            if best == -float("inf"):
                return None
            at, reached = scores.index(best), min(reached, best)
            if at == 0:
                left.append((symbols[0], reached))
            if at == len(symbols) - 2:
                right.append((symbols[-1], reached))
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return left + [(piece, -float("inf"))], right + [(piece, -float("inf"))]

    def fits(self, pair: tuple[str, str]) -> bool:
        """True when two neighbouring pieces, merged anew, come out the same.

        Both pieces are merged side by side; they stay apart unless the
        symbols facing each other at some moment merge before the next merge
        inside either piece takes one of them in.
        """
        a, b = pair
        before, after = self.seams[a], self.seams[b]
        if before is None or after is None:
            return False
        if not a:
            return True
        i = j = 0
        right, left, scores = before[1], after[0], self.scores
        while True:
            (x, x_until), (y, y_until) = right[i], left[j]
            score, until = scores.get(x + y), max(x_until, y_until)
            if score is not None:
                if score > until:
                    return False
                if score == until:  # equal scores merge from the left, which needs the whole text
                    return self.merge(a + b) == [a, b]
            if until == -float("inf"):
                return True
            i, j = (i + 1, j) if x_until == until else (i, j + 1)

    def options(self, text: str, block: int) -> list[list[str]]:
        """For each position of a block, the tokens that start there, longest last."""
        low, high = block * BLOCK, min(len(text), (block + 1) * BLOCK)
        found = [[character] for character in text[low:high]]
        found += [[] for _ in range(self.longest)]  # pieces that start in the next block
        for end, (back, piece) in self.automaton.iter(text, low, min(len(text), high + self.longest)):
            found[end + back - low].append(piece)
        return found

    def backtrack(self, text: str) -> bytes:
        """Ids of a text, as little-endian 32-bit integers."""
        size, pairs = len(text), self.pairs
        tokens: list[str] = []
        choices: list[int] = []
        at = failed = block = 0
        choice, left = None, ""
        found = self.options(text, 0)
        while at < size:
            if at // BLOCK != block:
                block = at // BLOCK
                found = self.options(text, block)
            here = found[at - block * BLOCK]
            choice = len(here) - 1 if choice is None else choice
            while choice >= 0:
                token = here[choice]
                if pairs[left, token] and not (failed and failed >> at + len(token) & 1):
                    tokens.append(token)
                    choices.append(choice)
                    at, choice, left = at + len(token), None, token
                    break
                choice -= 1
            else:
                failed |= 1 << at
                at, choice = at - len(tokens.pop()), choices.pop() - 1
                left = tokens[-1] if tokens else ""
        return b"".join(map(self.codes.__getitem__, tokens))

    def code(self, token: str) -> bytes:
        """A piece's id, or the ids of the bytes of a character without one."""
        found = self.ids.get(token)
        return found.to_bytes(4, "little") if found is not None else b"".join(self.byte_ids[b] for b in token.encode())

    def chunk(self, text: str) -> bytes:
        """Ids of one word with the space marks before it."""
        if self.joining.search(text):
            return self.backtrack(text)
        first, *rest = self.parted.findall(text)
        if not rest:
            return self.backtrack(first)
        start = self.words[first[1:]] if first[0] == SPACE != first[1:2] and len(first) > 1 else self.parts[first]
        return start + b"".join(map(self.parts.__getitem__, rest))

    def encode(self, text: str | None) -> bytes:
        """Begin id, the text's ids and end id, as little-endian 32-bit integers."""
        if not text:
            body = b""
        elif SPACE in text or text[0] == " " or "  " in text:
            body = b"".join(map(self.chunk, self.spaced.findall(SPACE + text.replace(" ", SPACE))))
        else:
            body = b"".join(map(self.words.__getitem__, text.split(" ")))
        return self.begin + body + self.end

    def decode(self, ids: bytes | None) -> str:
        """The text of ids; a space before the first word is not part of it."""
        if not ids:
            return ""
        text = b"".join(map(self.surfaces.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """The codec of a model, built once per Python process."""
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    """A model file's bytes; they travel to the tasks, which need no file of their own."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """Add ``ids``: each text's token ids with begin and end ids, as binary
    little-endian 32-bit integers."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(codec(sent.value).encode)

    return docs.withColumn(ids, encode(F.coalesce(F.col(text), F.lit(""))))


def decode_ids(encoded: DataFrame, model: bytes, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """Add ``text``: the text that the ids of :func:`encode_texts` stand for."""
    sent = encoded.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        return column.map(codec(sent.value).decode)

    return encoded.withColumn(text, decode(F.col(ids)))
