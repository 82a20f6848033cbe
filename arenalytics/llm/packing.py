"""Best-fit packing of tokenised documents into fixed-length sequences.

Texts become token ids in the tasks that read them, and ids longer than a
sequence are cut into pieces.  For packing, a piece is only its length, so the
whole corpus shrinks to a histogram with one entry per length.  The driver packs
that histogram: lengths above a third of a sequence are matched greedily, at
most two to a sequence; shorter ones go where they fit best.  Each decision
covers every piece of a length that can be treated alike, so the plan has a few
thousand entries however many documents there are.  Pieces then find their
place by their number among the pieces of their length.

Cases: a NULL or empty text is its end mark alone; every row is packed, repeated
ones included; an empty table gives no pieces.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Mapping
from struct import pack
from typing import NamedTuple
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalytics.llm.text import slices
from arenalytics.session import materialize

CAPACITY = 2048
END_ID = 0


def _byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """The vocabulary of a byte-level pair-merging tokenizer as bytes and ranks.

    The end of a word is the byte 0xFF, which UTF-8 never uses.  None unless ids
    follow the order of the merges, which lets ids stand for ranks.
    """
    model = spec["model"]
    vocabulary, suffix = model["vocab"], model.get("end_of_word_suffix")
    merged = [vocabulary["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
    if not suffix or merged != list(range(len(vocabulary) - len(merged), len(vocabulary))):
        return None
    # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    to_byte = {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}
    return {
        bytes(map(to_byte.__getitem__, token.removesuffix(suffix))) + b"\xff" * token.endswith(suffix): number
        for token, number in vocabulary.items()
    }


class WordCoder:
    """Token ids of texts, remembered word by word.

    The tokenizer splits at white space before anything else, so the ids of a
    text are those of its words in order.  Words repeat far more often than
    they are new; at most ``max_words`` are remembered.  A new word of letters
    alone is one unit to the tokenizer and goes straight to the merging of pairs;
    any other goes through the whole tokenizer.
    """

    def __init__(self, spec: str, max_words: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        from tiktoken._tiktoken import CoreBPE
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        ranks = _byte_ranks(json.loads(spec))
        self.merge = CoreBPE(ranks, {}, r"\S+").encode_single_piece if ranks else None
        self.max_words = max_words
        self.known: dict[str, bytes] = {}

    def _letters(self, word: str) -> bytes | None:
        """Ids of a word of letters, or None for any other word."""
        plain = (word if word.isascii() else normalize("NFC", word)).lower()
        if not self.merge or not plain.isalpha() or "Σ" in word:  # Python lower-cases a last sigma differently
            return None
        ids = self.merge(plain.encode() + b"\xff")
        return pack(f"<{len(ids)}I", *ids)

    def _learn(self, words: set[str]) -> None:
        known, others = self.known, []
        marks = {mark: self._whole([mark])[0] for mark in ".,"}
        for word in words:
            mark = marks.get(word[-1:])
            core = word[:-1] if mark else word
            ids = known.get(core) if mark and core.isalpha() else None
            if ids is None:
                ids = self._letters(core)
            if ids is None:
                others.append(word)
            else:
                known[word] = ids + mark if mark else ids
        known.update(zip(others, self._whole(others)))

    def _whole(self, words: list[str]) -> list[bytes]:
        codes = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [pack(f"<{len(code.ids)}I", *code.ids) for code in codes]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        words = set().union(*split)
        if len(self.known) + len(words) > self.max_words:
            self.known.clear()
        self._learn({word for word in words if word not in self.known})
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


_coders: dict[int, WordCoder] = {}  # of this worker process, kept from task to task


def _coder(spec: str) -> WordCoder:
    key = hash(spec)
    if key not in _coders:
        _coders.clear()
        _coders[key] = WordCoder(spec)
    return _coders[key]


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents, add ``end_id`` to each and cut what is too long.

    Returns per piece: ``id_col``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``token_ids`` (little-endian unsigned
    32-bit integers), and ``lot`` and ``turn``, which number the pieces of one
    length within the task that made them.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, piece int, start long, length long, token_ids binary, lot int, turn long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(spec.value)
        lot = TaskContext.get().partitionId()
        turns = [0] * (capacity + 1)
        for batch in slices(batches):
            rows: list[tuple] = []
            for row, ids in enumerate(coder.encode(batch.column(1).to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((row, piece, at // 4, length, part, lot, turns[length]))
                    turns[length] += 1
            row, *columns = zip(*rows)
            types = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), *map(pa.array, columns, types)],
                names=[id_col, "piece", "start", "length", "token_ids", "lot", "turn"],
            )

    return docs.select(id_col, text_col).mapInArrow(run, schema)


class Run(NamedTuple):
    """Pieces of one length that fill sequences alike: pieces ``first`` to
    ``first + count - 1`` go ``each`` to a sequence, from ``sequence`` on, and
    stand there from ``place`` on."""

    length: int
    first: int
    count: int
    each: int
    sequence: int
    place: int


def plan_sequences(histogram: Mapping[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Pack ``histogram`` (length -> number of pieces) into few sequences."""
    runs: list[Run] = []
    left = {length: count for length, count in histogram.items() if count}
    used = dict.fromkeys(left, 0)
    groups: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room: first sequence, how many
    rooms = 0  # bit r is set while a group with room r exists
    opened = 0

    def put(length: int, count: int, each: int, sequence: int, place: int) -> None:
        runs.append(Run(length, used[length], count, each, sequence, place))
        used[length] += count
        left[length] -= count

    def free(room: int, sequence: int, count: int) -> None:
        nonlocal rooms
        if count and room:
            groups[room].append((sequence, count))
            rooms |= 1 << room

    # Large pieces: the longest takes the longest partner that still fits.
    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((x for x in large if x <= min(length, capacity - length) and left[x]), None)
            if partner == length:
                count = left[length] // 2
                if count:
                    put(length, 2 * count, 2, opened, 0)
                    free(capacity - 2 * length, opened, count)
                    opened += count
                    continue
                partner = next((x for x in large if x < length and left[x]), None)
            count = min(left[length], left[partner]) if partner else left[length]
            put(length, count, 1, opened, 0)
            if partner:
                put(partner, count, 1, opened, length)
            free(capacity - length - (partner or 0), opened, count)
            opened += count

    # Small pieces: the longest goes to the smallest room that holds it.
    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        while left[length]:
            fitting = rooms >> length << length
            if fitting:
                room = (fitting & -fitting).bit_length() - 1
                sequence, count = groups[room].pop()
                if not groups[room]:
                    rooms ^= 1 << room
            else:
                room, sequence = capacity, opened
                count = -(-left[length] // (capacity // length))
                opened += count
            each = room // length
            full = min(count, left[length] // each)
            if full:
                put(length, full * each, each, sequence, capacity - room)
                free(room - each * length, sequence, full)
            rest = left[length] if full < count else 0
            if rest:
                put(length, rest, rest, sequence + full, capacity - room)
                free(room - rest * length, sequence + full, 1)
            if room < capacity:
                free(room, sequence + full + bool(rest), count - full - bool(rest))
    return runs


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there.

    ``pieces`` comes from ``token_pieces``; columns may have been added or
    dropped.  It is written once, since its numbering must not change between
    the histogram and the lookup.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces)
    counts = pieces.groupBy("length", "lot").count()
    earlier = Window.partitionBy("length").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    lots = counts.select("length", "lot", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_earlier"))
    histogram = dict(pieces.groupBy("length").count().collect())  # at most ``capacity`` rows
    runs = spark.createDataFrame(
        plan_sequences(histogram, capacity),
        "_length long, _first long, _count long, _each long, _sequence long, _place long",
    )
    number = F.col("_earlier") + F.col("turn")
    numbered = pieces.join(lots, ["length", "lot"]).withColumn("_number", number)
    here = (F.col("length") == F.col("_length")) & (F.col("_number") >= F.col("_first")) & (
        F.col("_number") < F.col("_first") + F.col("_count")
    )
    inside = F.col("_number") - F.col("_first")
    kept = [c for c in pieces.columns if c not in ("lot", "turn")]
    return numbered.join(F.broadcast(runs), here).select(
        *kept,
        (F.col("_sequence") + F.floor(inside / F.col("_each"))).cast("long").alias("sequence_id"),
        (F.col("_place") + F.pmod(inside, F.col("_each")) * F.col("length")).cast("long").alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Packed training sequences: the pieces with their token ids and places."""
    return assign_sequences(token_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col), capacity)
