"""The faster encoder gives the tokenizer's own ids, and is left out where it could not."""

from __future__ import annotations

import json
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skyframe.llm.tokens import _BETWEEN, TokenIds, byte_letters, byte_level_encoder

PARTS = [
    *("the", "The", "HTTPServer", "don't", "we'll", "'s", "'S", "''ve", "l'été", "Größe", "日本語", "한국", "👩‍🚀", "Å", "x" * 700),
    *("12", "3.14", "²", "Ⅷ", "#!?", "...", "$$", "\0", "<|endoftext|>", "<|endof"),
    *(" ", "  ", "\n", "\n\n ", "\t", "\r\n", " ", " ", "\u0085"),
]


def byte_level_file(folder, joined: list[tuple[str, str]]) -> str:
    """A small byte-level tokenizer that joins these pairs, with ids in their order."""
    tokens = [*byte_letters(), *(a + b for a, b in joined)]
    model = {"type": "BPE", "vocab": {token: n for n, token in enumerate(tokens)}, "merges": [f"{a} {b}" for a, b in joined]}
    words = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    parts = {"version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None, "pre_tokenizer": words}
    path = folder / "tokenizer.json"
    path.write_text(json.dumps(parts | {"post_processor": None, "decoder": None, "model": model}))
    return str(path)


def has_faster_encoder(path: str) -> bool:
    return byte_level_encoder(path, Tokenizer.from_file(path)) is not None


def check(path: str, texts: list[str | None]) -> None:
    ids, lengths = TokenIds(path)(pa.array(texts, pa.string()))
    tokenizer = Tokenizer.from_file(path)
    expected = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert lengths.tolist() == [len(own) for own in expected]
    assert ids.tolist() == [i for own in expected for i in own]


def test_faster_encoder_gives_the_same_ids(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    assert has_faster_encoder(path)
    rng = random.Random(3)
    check(path, [None, "", *PARTS, *("".join(rng.choices(PARTS, k=rng.randint(1, 12))) for _ in range(3000))])


def test_texts_with_the_separating_mark(tokenizers_dir):
    check(os.path.join(tokenizers_dir, "byte_bpe_50k.json"), ["one two", f"three{_BETWEEN}four five", None, _BETWEEN])


def test_normalizing_tokenizer_encodes_itself(tokenizers_dir):
    assert not has_faster_encoder(os.path.join(tokenizers_dir, "word_bpe_49k.json"))


@pytest.mark.parametrize(
    "joined, same",
    [
        ([("a", "b"), ("ab", "c")], True),
        ([("a", "b"), ("b", "c"), ("a", "bc")], False),  # "abc" becomes "ab" and "c", never the last token
    ],
)
def test_only_where_the_order_of_ids_decides(tmp_path, joined, same):
    path = byte_level_file(tmp_path, joined)
    assert has_faster_encoder(path) == same
    check(path, ["abc", "bc abc", "aabcc ab", "cab"])
