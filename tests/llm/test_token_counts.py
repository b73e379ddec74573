"""Token counts against the tokenizer library."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from skyframe.llm.token_counts import TokenCounter, count_tokens


@pytest.fixture(scope="module")
def path(tokenizers_dir):
    return os.path.join(tokenizers_dir, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def test_random_signs(path, library):
    rng = random.Random(5)
    pieces = ["'", "'s", "'re", "'ll", "'v", " ", "  ", "\n", "\t", "a", "The", "er", "é", "日", "9", "12", "!", "...", " ", " ",
              "<|endoftext|>", "<|end", "\x00", "́", "😀", "ſ", "x" * 50]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(80))) for _ in range(3000)]
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert TokenCounter(path)(pa.array(texts)).tolist() == expected


def test_documents_and_awkward_rows(corpus, awkward, no_documents, path, library):
    for documents in (corpus, awkward):
        texts = [(r.doc_id, r.text or "") for r in documents.collect()]
        expected = [(i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in texts]
        assert sorted(map(tuple, count_tokens(documents, path).collect()), key=repr) == sorted(expected, key=repr)
    assert count_tokens(no_documents, path).count() == 0
