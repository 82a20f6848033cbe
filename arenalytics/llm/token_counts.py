"""Token counts under a unigram vocabulary, without producing tokens.

A unigram tokenizer splits each word into the pieces with the greatest total
score.  Only the number of pieces is asked for, so the search keeps two numbers
per position: the best score of a split that ends there and its piece count.  An
Aho-Corasick automaton finds every vocabulary piece inside a word in one pass.
Ties go to the split whose last piece starts earliest, as in the tokenizer
itself, which makes the counts equal to the lengths of its output.

Cases: NULL and empty texts have no tokens; characters outside the vocabulary
count one token per UTF-8 byte; repeated rows are counted one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.llm.text import slices, texts_of

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0


def unigram_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores from a SentencePiece model file.

    Models trained by pair merging store ranks instead of probabilities; their
    pieces get the log-probability that Zipf's law gives to the rank.  Control,
    unknown and byte pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return [(piece, -math.log(rank) - total) for rank, piece in enumerate(pieces, 1)]


class PieceCounter:
    """Number of pieces of words; at most ``max_words`` words are remembered."""

    def __init__(self, vocabulary: list[tuple[str, float]], max_words: int = 1_000_000):
        import ahocorasick

        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(map(itemgetter(1), vocabulary)) - UNKNOWN_PENALTY
        self.max_words = max_words
        self.known: dict[bytes, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces of one word, the mark of its start included."""
        text = WORD_START + word
        best = [0.0] + [-math.inf] * len(text)
        count = [0] * (len(text) + 1)
        done = 0

        def unknown_until(stop: int) -> None:
            # A character that is no piece itself is one unknown token.
            nonlocal done
            for end in range(done + 1, stop + 1):
                if end not in single and best[end - 1] + self.unknown > best[end]:
                    best[end] = best[end - 1] + self.unknown
                    count[end] = count[end - 1] + len(text[end - 1].encode("utf-8", "replace"))
            done = stop

        single: set[int] = set()
        for last, (length, score) in self.pieces.iter(text):  # by end, longest piece first
            end = last + 1
            if end - 1 > done:
                unknown_until(end - 1)
            if length == 1:
                single.add(end)
            total = best[end - length] + score
            if total > best[end]:
                best[end] = total
                count[end] = count[end - length] + 1
        unknown_until(len(text))
        return count[-1]

    def count(self, text: bytes) -> int:
        words = text.split()
        known = self.known
        try:
            return sum(map(known.__getitem__, words))
        except KeyError:
            new = {word for word in words if word not in known}
            if len(known) + len(new) > self.max_words:
                known.clear()
                new = set(words)
            for word in new:
                known[word] = self.count_word(word.decode("utf-8", "replace"))
            return sum(map(known.__getitem__, words))


_counters: dict[int, PieceCounter] = {}  # of this worker process, kept from task to task


def _counter(vocabulary: list[tuple[str, float]]) -> PieceCounter:
    key = hash(tuple(vocabulary))
    if key not in _counters:
        _counters.clear()
        _counters[key] = PieceCounter(vocabulary)
    return _counters[key]


def count_tokens(
    docs: DataFrame, vocabulary: list[tuple[str, float]], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``n_words`` and ``n_tokens`` of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in slices(batches):
            texts = texts_of(batch.column(1))
            words = pa.array([len(text.split()) for text in texts], pa.int64())
            tokens = pa.array(map(counter.count, texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), words, tokens], names=[id_col, "n_words", "n_tokens"])

    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(
        run, f"`{id_col}` {id_type}, n_words long, n_tokens long"
    )
