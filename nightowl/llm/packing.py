"""Best-fit packing of tokenised documents into training sequences.

Documents are tokenised once into pieces of at most one sequence. Only the
number of pieces of each length (at most ``capacity`` numbers, whatever the
size of the corpus) reaches the driver, which plans sequences as patterns of
lengths: the longest open length, then one, two or three lengths that fill its
gap exactly as long as pieces of those lengths last, else the longest length
that fits. A pattern is repeated while its lengths last, so the plan stays
small. Pieces then find their places by their rank among pieces of their length.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightowl.llm.pieces import PieceMemory, byte_symbols, is_lower_letters
from nightowl.llm.text_arrays import row_chunks, schema_with
from nightowl.session import shared_dir

# Pieces that are encoded at once.
_ENCODED = 2000
# Bytes of text that are cut into pieces at once.
_PART_BYTES = 1 << 19
_WRITTEN = dict(enumerate(byte_symbols()))


class WordEndTokenizer:
    """A tokenizer that encodes each distinct piece of text once, for vocabularies
    with word ends: see ``pieces``."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        # Runs of lower-case letters stay as they are until the merges, so these go straight there.
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = WhitespaceSplit()
        self.memory = PieceMemory(self._encode)

    def _encode(self, pieces: list[bytes]) -> list[bytes]:
        found: dict[bytes, bytes] = {}
        letters = list(filter(is_lower_letters, pieces))
        others = list(set(pieces).difference(letters))
        # Encodings are large, so few exist at a time.
        for at in range(0, len(others), _ENCODED):
            own = others[at : at + _ENCODED]
            encoded = self.tokenizer.encode_batch_fast([p.decode() for p in own], add_special_tokens=False)
            found.update((piece, array("I", ids.ids).tobytes()) for piece, ids in zip(own, encoded))
        for at in range(0, len(letters), _ENCODED):
            own = letters[at : at + _ENCODED]
            # ASCII letters are written as themselves.
            written = [p.decode() if p.isascii() else p.decode("latin-1").translate(_WRITTEN) for p in own]
            encoded = self.merges.encode(" ".join(written), add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4").tobytes()
            stops = 4 * np.cumsum(np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(own)))
            found.update((piece, ids[begin:stop]) for piece, begin, stop in zip(own, [0, *stops.tolist()], stops.tolist()))
        return [found[p] for p in pieces]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, ends)``: the ids of all texts one after another, and where each text's end."""
        return self.memory.ids(texts)


_TOKENIZERS: dict[str, WordEndTokenizer] = {}


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` (and ``ids``): documents as
    token ids followed by ``end_id``, cut only where longer than ``capacity``.

    A null or empty text has the end id alone. ``tokenizer_path`` must exist on
    every executor.
    """
    types = docs.select("doc_id").schema[0].dataType.simpleString()
    schema = f"doc_id {types}, piece int, start bigint, length bigint, ids_crc32 bigint"
    schema += ", ids array<int>" if keep_ids else ""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _TOKENIZERS.get(tokenizer_path) or _TOKENIZERS.setdefault(tokenizer_path, WordEndTokenizer(tokenizer_path))
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in row_chunks(batch, "text", _PART_BYTES):
                rows, piece, start, length, crc, ids = [], [], [], [], [], []
                every, ends = tokens.encode(part.column("text"))
                for row, own_ids in enumerate(np.split(every, ends[:-1])):
                    data = own_ids.tobytes() + end
                    for k, at in enumerate(range(0, len(data), 4 * capacity)):
                        own = data[at : at + 4 * capacity]
                        rows.append(row)
                        piece.append(k)
                        start.append(at // 4)
                        length.append(len(own) // 4)
                        crc.append(zlib.crc32(own))
                        if keep_ids:
                            ids.append(np.frombuffer(own, "<i4"))
                columns = [part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32())]
                columns += [pa.array(x, pa.int64()) for x in (start, length, crc)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


class LengthStock:
    """How many pieces of each length are left, with lookups of the one, two or
    three lengths that add up to a sum exactly."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, np.int64)
        for length, count in counts.items():
            self.left[length] = count

    def _pair(self, total: int) -> tuple[int, ...]:
        if total < 2:
            return ()
        low = np.arange(1, total // 2 + 1)
        fits = (self.left[low] > 0) & (self.left[total - low] > (low == total - low))
        found = np.flatnonzero(fits)
        # The most uneven pair keeps middling lengths for later gaps.
        return (total - int(low[found[0]]), int(low[found[0]])) if len(found) else ()

    def exact(self, total: int) -> tuple[int, ...]:
        """Up to three lengths in stock that sum to ``total``, else nothing."""
        if total > 0 and self.left[total]:
            return (total,)
        if pair := self._pair(total):
            return pair
        for longest in np.flatnonzero(self.left[: max(total, 0)])[::-1].tolist():
            if 3 * longest < total:
                break
            self.left[longest] -= 1
            pair = self._pair(total - longest)
            self.left[longest] += 1
            if pair:
                return (longest, *pair)
        return ()

    def longest(self, most: int) -> int:
        found = np.flatnonzero(self.left[: most + 1])
        return int(found[-1]) if len(found) else 0


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences follow each; together they
    use every piece once."""
    stock, plan = LengthStock(counts, capacity), []
    while first := stock.longest(capacity):
        pattern, gap = [first], capacity - first
        stock.left[first] -= 1
        while gap:
            more = stock.exact(gap) or ((fit,) if (fit := stock.longest(gap)) else ())
            if not more:
                break
            pattern.extend(more)
            gap -= sum(more)
            for length in more:
                stock.left[length] -= 1
        needs = Counter(pattern)
        again = min(int(stock.left[length]) // need for length, need in needs.items())
        for length, need in needs.items():
            stock.left[length] -= again * need
        plan.append((tuple(pattern), 1 + again))
    return plan


def _places(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive ranks that follow one pattern: where each run begins
    among all pieces ordered by length, its first sequence and its offset."""
    base = dict(zip(sorted(counts), np.cumsum([0, *(counts[k] for k in sorted(counts))]).tolist()))
    used: Counter[int] = Counter()
    runs, sequence = [], 0
    for pattern, copies in plan_sequences(counts, capacity):
        offset = 0
        for length in pattern:
            runs.append((base[length] + used[length], sequence, offset))
            used[length] += copies
            offset += length
        sequence += copies
    runs.sort()
    starts = np.zeros(capacity + 1, np.int64)
    for length, first in base.items():
        starts[length] = first
    return starts, *(np.array([r[k] for r in runs], np.int64) for k in range(3))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """The pieces of ``token_pieces`` with ``sequence_id`` and ``offset``.

    Every document appears, also with a null or empty text; repeated rows are
    packed as often as they occur; an empty table gives no rows. Pieces of a
    sequence follow each other without gaps from offset 0.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id, keep_ids)
    pieces = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts))).checkpoint()
    # At most capacity x salts groups: one length, however common, is ranked in many tasks.
    groups = pieces.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    starts, first_rank, first_sequence, offsets = _places(counts, capacity)
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    ranked = (
        pieces.withColumn("rank", F.row_number().over(within) - 1)
        .join(groups, ["length", "salt"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        .select(*[c for c in pieces.columns if c != "salt"], "rank")
    )
    out = schema_with(ranked.drop("rank"), "sequence_id bigint, offset bigint")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy() + starts[batch.column("length").to_numpy()]
            run = np.searchsorted(first_rank, rank, side="right") - 1
            columns = [batch.column(c) for c in batch.schema.names if c != "rank"]
            columns += [pa.array(first_sequence[run] + rank - first_rank[run]), pa.array(offsets[run])]
            yield pa.RecordBatch.from_arrays(columns, names=out.names)

    return ranked.mapInArrow(place, out)
