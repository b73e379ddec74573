"""Token ids of many texts at once, with each distinct piece of text tokenized only once."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa

from skyframe.llm.arrays import _BYTE_VALUES, _SPACE, sums_between, text_bytes

#: Words as byte-level tokenizers cut them.
_BYTE_LEVEL_WORDS = r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
#: Stands between texts that are encoded together.
_BETWEEN = "\0<next>\0"
_BPE_OPTIONS = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")


class Remembered:
    """Numbers already worked out for hashed keys, as sorted arrays."""

    def __init__(self, limit: int = 1_000_000):
        self.limit = limit
        self.keys = np.zeros(0, np.uint64)
        self.values = np.zeros(0, np.int64)

    def values_of(self, keys: np.ndarray, work_out: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The value of each key; ``work_out`` gets, for every new key, the index of one place it occurs."""
        unique, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, unique)
        known = np.zeros(len(unique), dtype=bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == unique[inside]
        values = np.empty(len(unique), dtype=np.int64)
        values[known] = self.values[at[known]]
        if not known.all():
            values[~known] = work_out(first[~known])
            if len(self.keys) < self.limit:
                self.keys = np.insert(self.keys, at[~known], unique[~known])
                self.values = np.insert(self.values, at[~known], values[~known])
        return values[inverse]


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bytes where a text can be cut without changing its tokens: white space after a word.

    Tokenizers split texts into words first, and no word has white space after
    another character.  To keep clear of Unicode's own spaces, only words that
    end in an ASCII or Latin-1 character count.
    """
    cut = np.zeros(len(data), dtype=bool)
    before = data[:-1]
    plain = (before < 128) & ~_SPACE[before] & (before > 32)
    plain[1:] |= data[:-2] == 0xC3
    cut[1:] = _SPACE[data[1:]] & plain
    cut[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
    return np.flatnonzero(cut)


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the tokenizer's file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_level_encoder(path: str, tokenizer) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]] | None:
    """A faster way to the ids that ``tokenizer``, read from ``path``, gives for texts, and to their numbers.

    tiktoken joins the two neighbours that make the token with the lowest id.
    That is the same as following the list of merges if the list is in the
    order of the ids and makes every token of the vocabulary from its own
    bytes.  None for other tokenizers, or where tiktoken is not installed.
    """
    try:
        import tiktoken
    except ImportError:
        return None
    with open(path, encoding="utf-8") as file:
        description = json.load(file)
    model, words, added = description["model"], description["pre_tokenizer"], description["added_tokens"]
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in _BPE_OPTIONS)
        or any(description[step] for step in ("normalizer", "truncation", "padding"))
        or (words or {}).get("type") != "ByteLevel"
        or words["add_prefix_space"]
        or not words.get("use_regex", True)
        or len(added) > 1
        or any(token[option] for token in added for option in ("single_word", "lstrip", "rstrip"))
    ):
        return None
    special = {token["content"]: token["id"] for token in added}
    vocabulary = {token: number for token, number in model["vocab"].items() if token not in special}
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    made = [vocabulary.get(a + b, -1) for a, b in pairs]
    letters = byte_letters()
    if (
        made != sorted(set(made))
        or not letters.keys() <= vocabulary.keys()
        or any(len(tokenizer.model.tokenize(token)) != 1 for token in vocabulary)
    ):
        return None
    ranks = {bytes(letters[c] for c in token): number for token, number in vocabulary.items()}
    between = max([*ranks.values(), *special.values()]) + 1
    marks = special | {_BETWEEN: between}
    encoding = tiktoken.Encoding(path, pat_str=_BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens=marks)

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = "".join(text + _BETWEEN for text in texts)
        ids = encoding.encode_to_numpy(joined, allowed_special=set(marks), disallowed_special=())
        ends = np.flatnonzero(ids == between)
        if len(ends) != len(texts):  # a text holds the mark itself
            return _in_a_row([encoding.encode(text, allowed_special=set(special), disallowed_special=()) for text in texts])
        return ids[ids != between], np.diff(ends, prepend=-1) - 1

    return encode


def _in_a_row(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(ids) for ids in encoded], dtype=np.int64)
    return np.fromiter(chain.from_iterable(encoded), np.uint32, lengths.sum()), lengths


class TokenIds:
    """Ids as the tokenizer at ``path`` gives them for whole texts, without added special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.encode = byte_level_encoder(path, self.tokenizer) or self._encode
        self._forget()

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return _in_a_row([encoding.ids for encoding in encoded])

    def _forget(self) -> None:
        self.seen = Remembered()
        self.ids = array("I")
        self.starts, self.lengths = array("q"), array("q")  # of each remembered piece's ids

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each text; null text has none."""
        if len(self.seen.keys) >= self.seen.limit:
            self._forget()
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        raw = data.tobytes()

        def encode(places: np.ndarray) -> np.ndarray:
            pieces = [raw[a:b].decode() for a, b in zip(starts[places].tolist(), ends[places].tolist())]
            ids, lengths = self.encode(pieces)
            found = len(self.starts) + np.arange(len(pieces))
            self.starts.frombytes((len(self.ids) + np.cumsum(lengths) - lengths).tobytes())
            self.lengths.frombytes(lengths.tobytes())
            self.ids.frombytes(ids.astype(np.uint32).tobytes())
            return found

        places = self.seen.values_of(sums_between(_BYTE_VALUES[data], starts, ends), encode)
        lengths = np.frombuffer(self.lengths, dtype=np.int64)[places]
        out = np.cumsum(lengths)
        index = np.repeat(np.frombuffer(self.starts, dtype=np.int64)[places] - (out - lengths), lengths) + np.arange(out[-1])
        ids = np.frombuffer(self.ids, dtype=np.uint32)[index] if out[-1] else np.zeros(0, np.uint32)
        before = np.append(0, out)[np.searchsorted(starts, offsets)]
        return ids, np.diff(before)


@cache
def token_ids(path: str) -> TokenIds:
    """This process's tokenizer for a file, with the pieces it has seen so far."""
    return TokenIds(path)
