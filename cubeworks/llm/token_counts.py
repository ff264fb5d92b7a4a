"""Count the tokens of whole texts without building them.

A unigram tokenizer picks the segmentation with the best total score. An Aho-Corasick automaton
lists all vocabulary pieces that occur in a word; dynamic programming keeps, for each position,
only the best score and how many pieces reach it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
MAX_CACHED = 500_000


def load_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a vocabulary file, without control, unknown and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class PieceCounts(dict):
    """Number of tokens by word, worked out when first asked for.

    Ties are settled as unigram tokenizers do: of equally good ways to reach a position, the
    one whose last piece starts first. A character no piece covers costs the lowest score less
    a penalty, and neighbouring ones make one token.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        import ahocorasick

        self.found = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def __missing__(self, word: bytes) -> int:
        text = WORD_START + word.decode()
        ends: list[list[tuple[int, float, bool]]] = [[] for _ in range(len(text) + 1)]
        for last, (length, score) in self.found.iter(text):
            ends[last + 1].append((last + 1 - length, score, False))
        best, pieces, open_end = [0.0], [0], [False]
        for end in range(1, len(text) + 1):
            if text[end - 1] not in self.single:
                ends[end].append((end - 1, self.unknown, True))
            top = None
            for start, score, unknown in sorted(ends[end]):
                total = best[start] + score
                if top is None or total > top[0]:
                    top = (total, pieces[start] + (not (unknown and open_end[start])), unknown)
            best.append(top[0])
            pieces.append(top[1])
            open_end.append(top[2])
        if len(self) < MAX_CACHED and len(word) <= 40:
            self[word] = pieces[-1]
        return pieces[-1]


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Return doc_id, n_words and n_tokens of every row of ``docs`` (doc_id, text).

    Words are separated by ASCII white space and tokenized with a word-start mark. A null or
    empty text has no tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(load_vocabulary(vocabulary))
        for batch in batches:
            words = [(text.as_py() or b"").split() for text in batch.column(1).cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, words), pa.int64()),
                 pa.array([sum(map(counts.__getitem__, own)) for own in words], pa.int64())],
                names=["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_tokens long")


def count_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents of a folder."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"), path)
