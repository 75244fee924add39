"""Packing token sequences for training: window cuts chosen by dynamic programming.

Documents keep their order and form streams of tokens, each document closed
by an end token. A stream is cut into windows of at most ``LENGTH`` tokens so
that padding plus penalties for cut documents are smallest: cuts between
documents are free, cuts between sentences cost little, cuts elsewhere cost
more. The best cost up to a cut only needs the best one among the cuts of the
last ``LENGTH`` tokens, which a monotone queue holds.

Each task packs the documents that it reads, so nothing is shuffled.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstar.llm.bpe import piece_encoder, texts_of, vocabulary
from fxstar.llm.pretokens import gather, pretokens
from fxstar.llm.tables import blocks, read

LENGTH = 1024
END_TOKEN = 0
STREAM_BYTES = 2 << 20
# What a cut costs, in tokens of padding.
SENTENCE_PENALTY, WORD_PENALTY = 2, 10
# Without a sentence end for so many tokens, a cut elsewhere is offered.
LONGEST_GAP = 32


def best_cuts(positions: list[int], penalties: list[int], length: int = LENGTH) -> list[int]:
    """The cheapest chain of cuts from the first to the last of the ascending ``positions``.

    Neighbouring positions lie at most ``length`` apart. The cost of a chain is
    the padding of its windows to ``length`` plus the penalties of its cuts.
    """
    # cost[j] = padding + penalties up to cut j, plus its position: then the window (i, j] adds just `length`.
    cost, came = [positions[0]] + [0] * (len(positions) - 1), [0] * len(positions)
    queue: deque[int] = deque([0])
    for j in range(1, len(positions)):
        while positions[queue[0]] < positions[j] - length:
            queue.popleft()
        came[j] = queue[0]
        cost[j] = value = cost[queue[0]] + length + penalties[j]
        while queue and cost[queue[-1]] > value:
            queue.pop()
        queue.append(j)
    chain, at = [len(positions) - 1], len(positions) - 1
    while at:
        at = came[at]
        chain.append(at)
    return [positions[k] for k in reversed(chain)]


def ends_sentence(word: str) -> bool:
    return "\n" in word or word.rstrip("\"')]").endswith((".", "!", "?"))


def token_stream(texts: list[str], content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids with an end token per text, each text's start (and the end of all), and the sentence ends."""
    found, one = pretokens(texts), piece_encoder(content)
    ids = [one(word.encode()) for word in found.words]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64)
    flat, starts = gather(np.array([i for x in ids for i in x], dtype=np.uint32), offsets, found.codes)
    stops = starts[found.bounds[1:]]
    closing = np.fromiter(map(ends_sentence, found.words), dtype=bool, count=len(found.words))
    sentences = starts[1:][closing[found.codes]]
    shift = np.searchsorted(stops, sentences)  # end tokens that go before
    return (np.insert(flat, stops, END_TOKEN), np.concatenate([[0], stops + np.arange(1, len(stops) + 1)]),
            sentences + shift)


def offered_cuts(starts: np.ndarray, sentences: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every place where a window may end, and the penalty of each."""
    known = np.union1d(starts, sentences)
    gap = min(LONGEST_GAP, length)
    wide = np.flatnonzero(np.diff(known) > gap)
    more = [np.arange(a + gap, b, gap) for a, b in zip(known[wide].tolist(), known[wide + 1].tolist(), strict=True)]
    places = np.union1d(known, np.concatenate([np.zeros(0, dtype=np.int64), *more]))
    penalties = np.full(len(places), WORD_PENALTY)
    penalties[np.searchsorted(places, sentences)] = SENTENCE_PENALTY
    penalties[np.searchsorted(places, starts)] = 0
    return places, penalties


def pack(docs: DataFrame, content: bytes, id_column: str = "doc_id", text_column: str = "text",
         length: int = LENGTH) -> DataFrame:
    """Pieces of documents and where each lies in its training sequence.

    Returns ``(id_column, start, length, doc_tokens, sequence_id, offset, ids)``:
    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit numbers.
    Every document, an empty or null text too, ends with one end token, and
    each token lies in exactly one piece. Rows with equal or null ids are packed
    as documents of their own; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(content)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        for block in blocks(batches, "text", STREAM_BYTES):
            ids, starts, sentences = token_stream(texts_of(block), shared.value)
            places, penalties = offered_cuts(starts, sentences, length)
            cuts = np.array(best_cuts(places.tolist(), penalties.tolist(), length))
            edges = np.union1d(cuts, starts)
            begin, size = edges[:-1], np.diff(edges)
            doc = np.searchsorted(starts, begin, side="right") - 1
            window = np.searchsorted(cuts, begin, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [block.column("id").take(pa.array(doc)), pa.array(begin - starts[doc]), pa.array(size),
                 pa.array(np.diff(starts)[doc]), pa.array(sequence + window), pa.array(begin - cuts[window]),
                 pa.Array.from_buffers(pa.binary(), len(begin), [
                     None, pa.py_buffer((edges * 4).astype(np.int32).tobytes()),
                     pa.py_buffer(ids.astype("<u4").tobytes())])],
                ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            sequence += len(cuts) - 1

    return rows.mapInArrow(pieces, f"id {rows.schema['id'].dataType.simpleString()}, start long, length long, "
                                   "doc_tokens long, sequence_id long, offset long, ids binary"
                           ).withColumnRenamed("id", id_column)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in its training sequence, with a checksum of its ids."""
    return (pack(read(spark, folder, "documents"), vocabulary())
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                    "offset"))
