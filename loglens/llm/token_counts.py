"""Token counts of texts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton enumerates the vocabulary's pieces inside a word, and one
pass over the word's characters carries the best score and the number of pieces up to
each. Ties go to the piece that starts first, as in the tokenizers library, so the
counts are those of its Unigram model over white-space separated words.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_START = "▁"
_UNKNOWN_PENALTY = 10.0
#: Words a task remembers the counts of; it starts anew when they are full.
REMEMBERED = 1_000_000


class UnigramCounter:
    """Counts the pieces of a word for a vocabulary of (piece, score).

    A character outside the vocabulary scores ``_UNKNOWN_PENALTY`` below the worst
    piece and stands for one piece per UTF-8 byte if the vocabulary has all pieces
    ``<0x00>`` to ``<0xFF>``; otherwise a run of such characters is one piece.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._unknown = min(score for _, score in vocabulary) - _UNKNOWN_PENALTY
        self._bytes = {f"<0x{i:02X}>" for i in range(256)} <= {piece for piece, _ in vocabulary}
        self._known: dict[bytes, int] = {}

    def count_word(self, word: str) -> int:
        text = WORD_START + word
        best, pieces, unknown = [0.0] + [None] * len(text), [0] * (len(text) + 1), [False] * (len(text) + 1)
        ends: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, match in self._pieces.iter(text):
            ends[end].append(match)
        for end, matches in enumerate(ends, 1):
            alone = False
            for length, score in sorted(matches, reverse=True):
                alone = alone or length == 1
                total = best[end - length] + score
                if best[end] is None or total > best[end]:
                    best[end], pieces[end] = total, pieces[end - length] + 1
            total = best[end - 1] + self._unknown
            if not alone and (best[end] is None or total > best[end]):
                more = len(text[end - 1].encode()) if self._bytes else int(not unknown[end - 1])
                best[end], pieces[end], unknown[end] = total, pieces[end - 1] + more, True
        return pieces[-1]

    def count(self, text: bytes) -> int:
        known, total = self._known, 0
        for word in text.split():
            n = known.get(word)
            if n is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                n = known[word] = self.count_word(word.decode())
            total += n
        return total


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """``doc_id`` and ``n_tokens`` (long), one row per row of ``docs`` (doc_id, text).

    The six ASCII white-space characters separate words. Null, empty and blank texts
    have 0 tokens; repeated rows and rows without doc_id are counted one by one; other
    columns are ignored. The vocabulary goes to every task.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(sent.value)
        for batch in batches:
            counts = [counter.count(text.as_buffer().to_pybytes()) if text.is_valid else 0
                      for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    rows = docs.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(run, rows.select("doc_id", F.lit(0).cast("long").alias("n_tokens")).schema)
