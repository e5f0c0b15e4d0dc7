"""Byte-pair encoding and decoding with a word-end vocabulary.

A piece of text begins as a doubly linked list of byte symbols. A priority queue
holds the merge rank of every neighbouring pair; the best pair is joined, its new
neighbours are queued, and queue entries whose symbols have changed since are
skipped. Decoding joins the vocabulary's strings.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from nightowl.llm.pieces import PieceMemory, byte_symbols, is_lower_letters
from nightowl.llm.text_arrays import row_chunks, schema_with

_SPACES = regex.compile(r"\s+")


class WordEndVocabulary:
    """The vocabulary and merges of a tokenizer file of byte-level BPE with word
    ends, lower case and dropped white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        model = stated["model"]
        vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in stated["added_tokens"]}
        strings = {i: s for s, i in [*vocabulary.items(), *self.special.items()]}
        self.strings = [strings.get(i, "").encode() for i in range(max(strings) + 1)]
        self.pattern = regex.compile(stated["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        symbols = byte_symbols()
        self.inner = [vocabulary[s] for s in symbols]
        self.last = [vocabulary[s + model["end_of_word_suffix"]] for s in symbols]
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(model["merges"])}
        self.memory = PieceMemory(lambda pieces: [np.array(self.encode_piece(p), "<u4").tobytes() for p in pieces])

    def encode_run(self, data: bytes) -> list[int]:
        """The ids of one run of letters, digit or run of other characters, as UTF-8."""
        merges, size = self.merges, len(data)
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        if size == 1:
            return symbols
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        queue = []
        for at in range(size - 1):
            if found := merges.get((symbols[at], symbols[at + 1])):
                queue.append((found[0], at, found[1]))
        heapq.heapify(queue)
        while queue:
            rank, at, joined = heapq.heappop(queue)
            right = after[at]
            if right >= size or merges.get((symbols[at], symbols[right])) != (rank, joined):
                continue  # One of the two has been joined with another since.
            symbols[at], symbols[right] = joined, -1
            following = after[at] = after[right]
            after[right] = size
            if following < size:
                before[following] = at
                if found := merges.get((joined, symbols[following])):
                    heapq.heappush(queue, (found[0], at, found[1]))
            if (left := before[at]) >= 0 and (found := merges.get((symbols[left], joined))):
                heapq.heappush(queue, (found[0], left, found[1]))
        return [s for s in symbols if s >= 0]

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of any text without white space at its ends."""
        if is_lower_letters(piece):
            return self.encode_run(piece)
        ids: list[int] = []
        text = piece.decode("utf-8", "surrogatepass")
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            plain = _SPACES.sub(" ", unicodedata.normalize("NFC", part))
            # Each character by itself: a final sigma, for one, has no special form here.
            for run in self.pattern.findall("".join(map(str.lower, plain))):
                ids += self.encode_run(run.encode("utf-8", "surrogatepass"))
        return ids

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, ends)``: the ids of all texts one after another, and where each text's end."""
        return self.memory.ids(texts)

    def decode(self, ids: np.ndarray) -> bytes:
        """The vocabulary's strings for ``ids``, set apart by spaces, as UTF-8."""
        return b" ".join(map(self.strings.__getitem__, ids.tolist()))


_VOCABULARIES: dict[str, WordEndVocabulary] = {}


def _vocabulary(path: str) -> WordEndVocabulary:
    return _VOCABULARIES.get(path) or _VOCABULARIES.setdefault(path, WordEndVocabulary(path))


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``docs`` with their ``text``'s token ids as ``ids``, a list of int.

    A null or empty text has no ids. A column ``ids`` that is there already is
    replaced. ``vocabulary_path`` must exist on every executor.
    """
    docs = docs.drop("ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(vocabulary_path)
        for batch in batches:
            for part in row_chunks(batch, "text"):
                ids, ends = vocabulary.encode(part.column("text"))
                stops = pa.array(np.concatenate([[0], ends]), pa.int32())
                lists = pa.ListArray.from_arrays(stops, pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "ids"])

    return docs.mapInArrow(encode, schema_with(docs, "ids array<int>"))


def decode_documents(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encoded`` with the text of its column ``ids`` as ``decoded`` (null ids: null)."""
    encoded = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(vocabulary_path)
        for batch in batches:
            lists = batch.column("ids")
            texts = [vocabulary.decode(x.values.to_numpy()).decode() if x.is_valid else None for x in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, schema_with(encoded, "decoded string"))


def encoding_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: what ``encode_documents``
    and ``decode_documents`` give, as digests, so that no ids leave the task.

    Ids are hashed as little-endian unsigned 32-bit numbers, decoded texts as UTF-8.
    One row per row of ``docs``; null texts count as empty.
    """
    id_type = docs.select("doc_id").schema[0].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(vocabulary_path)
        for batch in batches:
            for part in row_chunks(batch, "text"):
                ids, ends = vocabulary.encode(part.column("text"))
                each = np.split(ids, ends[:-1])
                arrays = [part.column("doc_id"), pa.array(list(map(len, each)), pa.int64())]
                arrays.append(pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in each]))
                arrays.append(pa.array([hashlib.sha256(vocabulary.decode(x)).hexdigest() for x in each]))
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = f"doc_id {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(digest, schema)
