"""Byte-pair encoding against the tokenizers library, and decoding."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from nightowl.llm import pieces
from nightowl.llm.byte_pairs import WordEndVocabulary, decode_documents, encode_documents, encoding_digests
from nightowl.llm.packing import WordEndTokenizer

# Made up to meet every rule: contractions, special tokens, spaces, letters that change when normalised or lower-cased.
PARTS = ["don't", "it's", "'S", "''ve", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>x", " ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x85"]
PARTS += [" ", " ", "é", "J̌", "İ", "ΣΑΣ", "K", "क़,", "Ÿ", "ß", "ẞ", "×", "÷", "ÀÉÎ", "é", "a", "B"]
PARTS += ["12", "½", "٣", "...", ",", "-", "😀", "한국", "하", "<", "|", "\x00", "\x7f", "_", "ﬁ", "̧", "thing", "ingtion", "²"]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    pick = random.Random(3)
    return [None, "", " ", "\n", "the" * 3000, "word " * 90000, *("".join(pick.choices(PARTS, k=pick.randint(1, 12))) for _ in range(5000))]


def test_ids_and_decoded_text_equal_the_library(texts, path):
    from tokenizers import Tokenizer

    library, own, remembered = Tokenizer.from_file(path), WordEndVocabulary(path), WordEndTokenizer(path)
    wanted = [x.ids for x in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for encoder in (own, remembered):
        ids, ends = encoder.encode(pa.array(texts, pa.string()))
        assert [x.tolist() for x in np.split(ids, ends[:-1])] == wanted
    for ids in wanted:
        assert own.decode(np.array(ids, np.uint32)).decode() == library.decode(ids, skip_special_tokens=False)


def test_memory_starts_anew_when_full(path, monkeypatch):
    own = WordEndVocabulary(path)
    first = own.encode(pa.array(["some words", "more"]))[0].tolist()
    monkeypatch.setattr(pieces, "REMEMBERED_BYTES", 0)
    assert own.encode(pa.array(["some words", "more"]))[0].tolist() == first
    assert len(own.memory.known) == 3


def test_documents_round_trip(spark, texts, path):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts[:300])], "doc_id long, text string, ids string")
    encoded = encode_documents(docs, path)
    got = {r.doc_id: r for r in decode_documents(encoded, path).collect()}
    digests = {r.doc_id: r for r in encoding_digests(docs, path).collect()}
    assert len(got) == len(digests) == 300
    for k, r in got.items():
        assert digests[k].n_tokens == len(r.ids)
        assert digests[k].ids_sha256 == hashlib.sha256(np.array(r.ids, "<u4").tobytes()).hexdigest()
        assert digests[k].decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest()
    assert got[0].ids == [] and encoding_digests(docs.limit(0), path).count() == 0
