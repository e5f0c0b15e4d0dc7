"""Language identification with string kernels.

Two texts are as alike as the share of character n-grams (all lengths up to
``max_n``, presence only) that they have in common. The kernel between a text
and a few landmark texts per language gives its Nystroem features; kernel ridge
regression on these, one language against the rest, gives the scores.

Kernel, Nystroem map and regression are linear in a text's n-gram presence
vector, so their matrices are multiplied once after training into one weight
per n-gram and language. A batch of texts is then scored by one product of its
sparse presence matrix with that weight matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightowl.llm.text_arrays import CHUNK_BYTES, row_chunks, schema_with

# N-grams are numbered by a hash of this many bits.
GRAM_BITS = 18
UNKNOWN = "und"
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


def text_grams(text: str, max_n: int, seen: np.ndarray) -> np.ndarray:
    """The distinct n-gram numbers of a lower-cased text; ``seen`` is scratch
    space of ``2 ** GRAM_BITS`` integers."""
    marks = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    found = []
    for start in range(0, len(marks), CHUNK_BYTES):
        part = marks[start : start + CHUNK_BYTES + max_n - 1]
        sums, hashes = np.zeros(len(part), np.uint32), []
        for n in range(1, min(max_n, len(part)) + 1):
            sums = sums[: len(part) - n + 1] + (part[n - 1 :] + np.uint32(n)) * _FACTORS[n - 1]
            mixed = (sums ^ (sums >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            hashes.append(mixed >> np.uint32(32 - GRAM_BITS))
        grams = np.concatenate(hashes)
        order = np.arange(len(grams), dtype=np.int32)
        seen[grams] = order  # the last of equal grams stays
        found.append(grams[seen[grams] == order])
    return found[0] if len(found) == 1 else np.unique(np.concatenate(found)) if found else np.empty(0, np.uint32)


def has_letters(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """One weight per n-gram and language, and one constant per language."""

    languages: list[str]
    weights: np.ndarray
    constants: np.ndarray
    max_n: int

    def scores(self, grams: list[np.ndarray]) -> np.ndarray:
        """Texts x languages: about 1 for a text's language, about -1 for others."""
        sizes = np.fromiter(map(len, grams), np.int64, len(grams))
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        products = np.add.reduceat(self.weights[np.concatenate(grams)], first, axis=0)
        return products / np.sqrt(sizes)[:, None] + self.constants


def fit(samples: list[tuple[str, np.ndarray]], landmarks_per_language: int, ridge: float, max_n: int) -> LanguageModel:
    """Train from ``(language, n-grams)`` pairs; each language's first ones are landmarks."""
    languages = sorted({language for language, _ in samples})
    taken = dict.fromkeys(languages, 0)
    landmarks = []
    for language, grams in samples:
        if taken[language] < landmarks_per_language:
            taken[language] += 1
            landmarks.append(grams)
    known, place = np.unique(np.concatenate(landmarks)), np.full(2**GRAM_BITS, -1, np.int32)
    place[known] = np.arange(len(known))
    presence = np.zeros((len(known), len(landmarks)), np.uint8)
    sizes = np.array([len(grams) for grams in landmarks], np.float64)
    for k, grams in enumerate(landmarks):
        presence[place[grams], k] = 1

    def kernel(grams: np.ndarray) -> np.ndarray:
        at = place[grams]
        return presence[at[at >= 0]].sum(axis=0, dtype=np.int32) / np.sqrt(len(grams) * sizes)

    values, vectors = np.linalg.eigh(np.array([kernel(g) for g in landmarks]))
    kept = values > 1e-6 * values[-1]
    nystroem = vectors[:, kept] / np.sqrt(values[kept])
    features = np.array([kernel(g) for _, g in samples]) @ nystroem
    targets = np.array([[1.0 if language == x else -1.0 for x in languages] for language, _ in samples])
    middle, mean = features.mean(axis=0), targets.mean(axis=0)
    centred = features - middle
    solved = np.linalg.solve(centred.T @ centred + ridge * np.eye(centred.shape[1]), centred.T @ (targets - mean))
    weights = np.zeros((2**GRAM_BITS, len(languages)), np.float32)
    for grams, weight in zip(landmarks, nystroem @ solved / np.sqrt(sizes)[:, None]):
        weights[grams] += weight
    return LanguageModel(languages, weights, mean - middle @ solved, max_n)


def train_language_model(
    docs: DataFrame,
    may_learn: Column | None = None,
    texts_per_language: int = 300,
    landmarks_per_language: int = 60,
    ridge: float = 0.1,
    max_n: int = 4,
) -> LanguageModel | None:
    """Learn from the ``text`` and non-null ``lang`` of rows where ``may_learn`` holds.

    At most ``texts_per_language`` whole texts of each language are used, those
    with the smallest hash of ``doc_id``; the driver receives their n-gram
    numbers, at most ``2 ** GRAM_BITS`` each. None if there is nothing to learn from.
    """
    usable = F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    labelled = docs.where(usable if may_learn is None else usable & may_learn)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # Ranked without texts; Spark keeps only the first rows of each task before the shuffle.
    chosen = labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
    chosen = chosen.where(F.col("place") <= texts_per_language).select("doc_id", "place")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(2**GRAM_BITS, np.int32)
        for batch in batches:
            found = [text_grams(t, max_n, seen).astype(np.int32) for t in batch.column("text").to_pylist()]
            arrays = [batch.column("lang"), batch.column("place"), pa.array(found, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["lang", "place", "grams"])

    picked = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id")
    rows = picked.mapInArrow(grams, "lang string, place int, grams array<int>").toArrow()
    rows = rows.sort_by([("place", "ascending"), ("lang", "ascending")])
    samples = [
        (language, found.values.to_numpy().astype(np.uint32))
        for language, found in zip(rows.column("lang").to_pylist(), (x for c in rows.column("grams").chunks for x in c))
    ]
    return fit(samples, landmarks_per_language, ridge, max_n) if samples else None


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score`` (0 to 1).

    Only ``text`` is looked at. A null text or one without letters is ``und``
    with score 0, and so is every text without a model. Columns of ``docs``
    named ``lang_pred`` or ``score`` are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = schema_with(docs, "lang_pred string, score double")
    names = schema.names

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(2**GRAM_BITS, np.int32)
        for batch in batches:
            for part in row_chunks(batch, "text"):
                texts = part.column("text").to_pylist()
                languages, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
                rows = [k for k, t in enumerate(texts) if model and has_letters(t)]
                if rows:
                    found = model.scores([text_grams(texts[k], model.max_n, seen) for k in rows])
                    scores[rows] = (np.clip(found.max(axis=1), -1, 1) + 1) / 2
                    for k, best in zip(rows, found.argmax(axis=1).tolist()):
                        languages[k] = model.languages[best]
                arrays = [*part.columns, pa.array(languages, pa.string()), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return docs.mapInArrow(predict, schema)
