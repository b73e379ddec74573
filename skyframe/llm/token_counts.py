"""Counting tokens with finite-state transducers compiled from a byte-level BPE tokenizer.

A first transducer reads character classes and marks where words begin.  Texts
are cut into chunks of equal length; each chunk's map from entry state to exit
state is worked out for all chunks at once, and a parallel prefix scan composes
the maps, which gives every chunk its true entry state.  A second transducer
reads the bytes of a word; each of its transitions carries the number of tokens
it adds.
"""

from __future__ import annotations

import json
import unicodedata
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyframe.llm.arrays import mixed, slices, sums_between, text_bytes
from skyframe.llm.tokens import Remembered, byte_letters
from skyframe.session import ship_package

CHUNK = 64

#: Compiled states of words that a worker keeps from one batch of texts to the next.
MAX_STATES = 100_000

# Character classes; the letters are those of the contractions 's 't 'm 'd 're 've 'll.
LETTER, STMD, R, V, L, E, NUMBER, OTHER, QUOTE, BLANK, SPACE, END = range(12)
# States, named for what has been read of the current word.
(START, LETTERS, NUMBERS, OTHERS, BLANK_1, SPACE_1, BLANK_N, SPACE_N, QUOTED, QUOTED_R, QUOTED_V, QUOTED_L) = range(12)
# Outputs: a word begins at this character, at the one before, or both.
HERE, BEFORE = 1, 2


def _word_transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next state and output for ``class * 16 + state``."""
    begins = {NUMBER: NUMBERS, OTHER: OTHERS, QUOTE: QUOTED, BLANK: BLANK_1, SPACE: SPACE_1, END: START}
    begins |= dict.fromkeys((LETTER, STMD, R, V, L, E), LETTERS)
    glued = begins | {QUOTE: OTHERS}  # after a blank, a quote is like any other sign
    goes_on = {LETTERS: {LETTERS}, NUMBERS: {NUMBERS}, OTHERS: {OTHERS, QUOTED}}
    pending = {QUOTED_R: E, QUOTED_V: E, QUOTED_L: L}

    def step(state: int, kind: int) -> tuple[int, int]:
        begun = begins[kind]
        here = 0 if kind == END else HERE
        if state in pending:
            if kind == pending[state]:
                return START, 0
            return (LETTERS, BEFORE) if begun == LETTERS else (begun, BEFORE | here)
        if state == QUOTED:
            short = {STMD: START, R: QUOTED_R, V: QUOTED_V, L: QUOTED_L, OTHER: OTHERS, QUOTE: OTHERS}
            return (short[kind], 0) if kind in short else (begun, here)
        if state in goes_on and begun in goes_on[state]:
            return state, 0
        if state in (BLANK_1, SPACE_1, BLANK_N, SPACE_N):
            if kind in (BLANK, SPACE):
                return (BLANK_N if kind == BLANK else SPACE_N), 0
            if kind == END:
                return START, 0
            last = BEFORE if state in (BLANK_N, SPACE_N) else 0  # the last of several spaces stands apart
            return (glued[kind], last) if state in (BLANK_1, BLANK_N) else (begun, last | HERE)
        return begun, here

    table = np.array([step(s, k) if s < 12 else (0, 0) for k in range(12) for s in range(16)], dtype=np.uint8)
    return np.ascontiguousarray(table[:, 0]), np.ascontiguousarray(table[:, 1])


@cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], dtype=np.uint8)
    table[[*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    for kind, characters in ((BLANK, " "), (QUOTE, "'"), (STMD, "stmd"), (R, "r"), (V, "v"), (L, "l"), (E, "e")):
        table[[ord(c) for c in characters]] = kind
    return table


def word_starts(classes: np.ndarray) -> np.ndarray:
    """Which characters begin a word, for a row of character classes that ends with ``END``."""
    moves, outputs = _word_transitions()
    padded = np.full(-(-len(classes) // CHUNK) * CHUNK, END, dtype=np.uint16)
    padded[: len(classes)] = classes
    columns = np.ascontiguousarray(padded.reshape(-1, CHUNK).T) * np.uint16(16)
    maps = np.tile(np.arange(12, dtype=np.uint8), (columns.shape[1], 1))
    for column in columns:
        maps = moves[column[:, None] + maps]
    step = 1
    while step < len(maps):  # afterwards maps[i] leads through all chunks up to i
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step], axis=1)
        step *= 2
    states = np.append(np.uint8(START), maps[:-1, START])
    marks = np.empty(columns.shape, dtype=np.uint8)
    for column, mark in zip(columns, marks):
        at = column + states
        mark[:] = outputs[at]
        states = moves[at]
    marks = marks.T.ravel()
    starts = (marks & HERE) > 0
    starts[:-1] |= (marks[1:] & BEFORE) > 0
    return starts[: len(classes)]


class WordTransducer:
    """Counts the BPE tokens of a word, byte by byte.

    A tokenization is the right one exactly if each two neighbouring tokens
    are what BPE makes of their joined bytes.  So the last token of every
    prefix is unique, and a state needs only the places where a longer token
    may still begin: how far each has come in the vocabulary's prefix tree, the
    token before it, and the count there relative to now.  States and their
    transitions are compiled when first met.
    """

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        self.tokens = {number: token for token, number in vocabulary.items()}
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.children: list[dict[int, int]] = [{}]
        self.token_at: list[int | None] = [None]
        for token, number in vocabulary.items():
            node = 0
            for byte in token:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token_at.append(None)
                node = self.children[node][byte]
            self.token_at[node] = number
        self.forget()

    def forget(self) -> None:
        """Drop all compiled states; they are compiled again when next met."""
        self.neighbours: dict[tuple[int, int], bool] = {}
        first = ((0, None, 0),)
        self.states = [first]
        self.numbers = {first: 0}
        self.moves: list[dict[int, tuple[int, int]]] = [{}]

    def _merged(self, word: bytes) -> list[bytes]:
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            best = min(pairwise(parts), key=lambda pair: self.ranks.get(pair, len(self.ranks)))
            if best not in self.ranks:
                break
            joined, i = [], 0
            while i < len(parts):
                both = tuple(parts[i : i + 2]) == best
                joined.append(parts[i] + parts[i + 1] if both else parts[i])
                i += 1 + both
            parts = joined
        return parts

    def _may_follow(self, before: int | None, token: int) -> bool:
        if before is None:
            return True
        if (before, token) not in self.neighbours:
            pair = [self.tokens[before], self.tokens[token]]
            self.neighbours[before, token] = self._merged(b"".join(pair)) == pair
        return self.neighbours[before, token]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        reached = [
            (self.children[node][byte], before, count)
            for node, before, count in self.states[state]
            if byte in self.children[node]
        ]
        last, added = next(
            (self.token_at[node], count + 1)
            for node, before, count in reached
            if self.token_at[node] is not None and self._may_follow(before, self.token_at[node])
        )
        following = (*((n, b, c - added) for n, b, c in reached if self.children[n]), (0, last, 0))
        number = self.numbers.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
            self.moves.append({})
        self.moves[state][byte] = number, added
        return number, added

    def count(self, word: bytes) -> int:
        """The number of tokens of ``word``."""
        state = total = 0
        for byte in word:
            move = self.moves[state].get(byte)
            state, added = move or self._compile(state, byte)
            total += added
        return total


class TokenCounter:
    """Counts tokens of whole texts as the byte-level BPE tokenizer in a JSON file does."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            description = json.load(file)
        letters = byte_letters()
        self.special = [t["content"] for t in description["added_tokens"]]

        def spelled(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        model = description["model"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        vocabulary = {spelled(t): n for t, n in model["vocab"].items() if t not in self.special}
        self.words = WordTransducer(vocabulary, [(spelled(a), spelled(b)) for a, b in pairs])
        self.seen = Remembered()
        self.values = mixed(np.arange(1, 0x110001, dtype=np.uint64))

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Tokens per text; none for null.  A special token's own text counts as that token."""
        if len(self.words.states) > MAX_STATES:
            self.words.forget()
        parts, parts_of = [], []
        for text in texts.to_pylist():
            own = [text or ""]
            for special in self.special:
                own = [piece for part in own for piece in part.split(special)]
            parts += own
            parts_of.append(len(own))
        if not parts:
            return np.zeros(0, np.int64)
        joined = "\n".join(parts) + "\n"
        ends = np.cumsum([len(part) + 1 for part in parts])
        characters = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        classes = _classes()[characters]
        classes[ends - 1] = END
        begins = word_starts(classes)
        starts = np.flatnonzero(begins)
        begins[ends - 1] = True
        bounds = np.append(np.flatnonzero(begins), len(characters))
        stops = bounds[np.searchsorted(bounds, starts) + 1]

        def count(places: np.ndarray) -> list[int]:
            spans = zip(starts[places].tolist(), stops[places].tolist())
            return [self.words.count(joined[a:b].encode()) for a, b in spans]

        counts = self.seen.values_of(sums_between(self.values[characters], starts, stops), count)
        before = np.append(0, np.cumsum(counts))[np.searchsorted(starts, np.append(0, ends))]
        last_parts = np.cumsum(parts_of)
        return np.diff(np.append(0, before[last_parts])) + np.array(parts_of) - 1


@cache
def token_counter(path: str) -> TokenCounter:
    """This process's counter for a tokenizer file, with what it has compiled so far."""
    return TokenCounter(path)


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row of ``documents``.

    ``tokenizer_path`` names a byte-level BPE tokenizer in JSON, readable on
    every executor.  Null and empty texts have no tokens; repeated rows are
    counted each.
    """
    ship_package(documents.sparkSession)

    def count(batches):
        counter = token_counter(tokenizer_path)
        for batch in batches:
            counts = [counter(piece) for piece in slices(batch["text"])]
            total = np.concatenate(counts) if counts else np.zeros(0, np.int64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": np.diff(text_bytes(batch["text"])[1]), "n_tokens": total})

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
