"""Token counts equal those of the tokenizer library, however texts are cut into chunks."""

import os
import random

import pytest
from tokenizers import Tokenizer

from ratepanel.llm.token_counts import TOKENIZER_FILE, counter, token_counts

PIECES = ["a", "e", "th", "ing", "the", " ", "  ", "\n", "\t", "'s", "'t", "é", "　", "\x85", "\x1c", "​", "1", "²",
          "Ⅷ", "<|endoftext|>", "<|endof", "!", "\U0001f600", "ß", "的", "\xa0", "A", "0000", "____", "\x00", "́"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def test_counts_match_library_and_chunks_compose(path):
    library, rng = Tokenizer.from_file(path), random.Random(1)
    with open(path, encoding="utf-8") as file:
        own = counter(file.read())
    for _ in range(3_000):
        text = "".join(rng.choices(PIECES, k=rng.randrange(30)))
        assert own.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)
        size = rng.randrange(1, 9)
        chunks = [text[i:i + size] for i in range(0, len(text), size)] or [""]
        assert own.total([own.summary(chunk) for chunk in chunks]) == own.count(text)


@pytest.mark.parametrize("chunk_chars", [7, 1 << 16])
def test_table(spark, path, chunk_chars):
    texts = ["", None, "One two  three\n", "x" * 500, " " * 300, "naïve <|endoftext|> word " * 20, "One two  three\n"]
    docs = spark.createDataFrame(list(enumerate(texts[:-1])) + [(2, texts[-1])], "doc_id long, text string")
    library = Tokenizer.from_file(path)
    got = token_counts(docs, path, limit=4, chunk_chars=chunk_chars).collect()
    want = [(i if i < 6 else 2, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
            for i, t in enumerate(texts)]
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == sorted(want)
    assert all(r.over_limit == (r.n_tokens > 4) for r in got)
    assert token_counts(docs.limit(0), path).count() == 0
