"""Byte-level BPE over a corpus: every distinct pre-token of the corpus is encoded once.

Texts are split into pre-tokens, block by block. Each block sends its
distinct pre-tokens, dealt out by hash, to the task that encodes them; a
pre-token met in many blocks always reaches the same task, which encodes it
once. The ids come back to the block, where each text's ids are put together
by position, and decoded again through the table of token bytes.

Only the vocabulary is sent to every task; its size does not depend on the
corpus.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstar.llm.pretokens import gather, pretokens
from fxstar.llm.tables import blocks, read, shuffle_partitions

BLOCK_BYTES = 8 << 20


def vocabulary(folder: str | None = None) -> bytes:
    """The rank file of the 50k byte-level vocabulary; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@cache
def ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@cache
def piece_encoder(content: bytes):
    """A function from one pre-token's UTF-8 bytes to its ids."""
    coding = tiktoken.Encoding("byte-bpe", pat_str=r"[\s\S]+", mergeable_ranks=ranks(content), special_tokens={})
    return coding._encode_single_piece


@cache
def token_bytes(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens one after another by id, and where each token's bytes start."""
    table = {rank: token for token, rank in ranks(content).items()}
    tokens = [table.get(i, b"") for i in range(max(table) + 1)]
    return (np.frombuffer(b"".join(tokens), dtype=np.uint8),
            np.concatenate([[0], np.cumsum([len(t) for t in tokens])]))


def packed(values) -> bytes:
    return pa.compress(np.ascontiguousarray(values).tobytes(), codec="zstd", asbytes=True)


def packed_with_size(values: np.ndarray) -> dict:
    return {"size": values.nbytes, "data": packed(values)}


def unpacked(cell: dict, dtype: str) -> np.ndarray:
    if not cell["size"]:
        return np.zeros(0, dtype=dtype)
    return np.frombuffer(pa.decompress(cell["data"], cell["size"], codec="zstd", asbytes=True), dtype=dtype)


CELL = "struct<size: bigint, data: binary>"
ARROW_CELL = pa.struct([("size", pa.int64()), ("data", pa.binary())])


def numbered_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Blocks of texts with a name that is the same whenever the same table is scanned."""
    part = TaskContext.get().partitionId()
    for number, block in enumerate(blocks(batches, "text", BLOCK_BYTES)):
        yield f"{part}-{number}", block


def texts_of(block: pa.RecordBatch) -> list[str]:
    return [text or "" for text in block.column("text").to_pylist()]


def encode(docs: DataFrame, content: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids and decoded bytes of every text: ``(id_column, token_ids array<int>, decoded binary)``.

    Whole texts are encoded as ordinary text, without special tokens. A null
    text counts as empty and has no ids. Rows with equal or null ids each give
    their own row; other columns are ignored, whatever their names.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(content)
    buckets = shuffle_partitions(spark)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, block in numbered_blocks(batches):
            found = pretokens(texts_of(block))
            words = [word.encode() for word in found.words]
            bucket = ((found.hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            edges = np.searchsorted(bucket, np.arange(buckets + 1)).tolist()
            cells = [(n, a, b) for n, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if b > a]
            yield pa.RecordBatch.from_pydict({
                "block": [name] * len(cells),
                "bucket": pa.array([n for n, _, _ in cells], pa.int32()),
                "lengths": pa.array([packed_with_size(np.array([len(w) for w in words[a:b]], dtype=np.int32))
                                     for _, a, b in cells], ARROW_CELL),
                "words": pa.array([packed_with_size(np.frombuffer(b"".join(words[a:b]), dtype=np.uint8))
                                   for _, a, b in cells], ARROW_CELL)})

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, known = piece_encoder(shared.value), {}
        for batch in batches:
            for row in batch.to_pylist():
                joined, at, ids = unpacked(row["words"], "u1").tobytes(), 0, []
                for length in unpacked(row["lengths"], "<i4").tolist():
                    word = joined[at:at + length]
                    if word not in known:
                        known[word] = one(word)
                    ids.append(known[word])
                    at += length
                yield pa.RecordBatch.from_pydict({
                    "block": [row["block"]], "bucket": pa.array([row["bucket"]], pa.int32()),
                    "counts": pa.array([packed_with_size(np.array([len(x) for x in ids], dtype=np.int32))], ARROW_CELL),
                    "ids": pa.array([packed_with_size(np.array([i for x in ids for i in x], dtype=np.int32))],
                                    ARROW_CELL)})

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, block in numbered_blocks(batches):
            found = pretokens(texts_of(block))
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block.column("id")),
                 pa.array([packed_with_size(found.bounds)], ARROW_CELL),
                 pa.array([packed_with_size(found.codes)], ARROW_CELL)], ["block", "doc_ids", "bounds", "codes"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, offsets = token_bytes(shared.value)
        for batch in batches:
            for row in range(batch.num_rows):
                names = batch.slice(row, 1).column("doc_ids").flatten()
                cells = batch.slice(row, 1).select(["bounds", "codes", "encoded"]).to_pylist()[0]
                encoded = cells["encoded"] or []
                counts = np.concatenate([np.zeros(0, "<i4"), *(unpacked(x["counts"], "<i4") for x in encoded)])
                flat = np.concatenate([np.zeros(0, "<i4"), *(unpacked(x["ids"], "<i4") for x in encoded)]).astype(np.int32)
                places = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
                ids, starts = gather(flat, places, unpacked(cells["codes"], "<i4"))
                cuts = starts[unpacked(cells["bounds"], "<i8")]
                decoded, ends = gather(letters, offsets, ids)
                yield pa.RecordBatch.from_arrays(
                    [names, pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids, pa.int32())),
                     pa.Array.from_buffers(pa.binary(), len(names), [
                         None, pa.py_buffer(ends[cuts].astype(np.int32).tobytes()), pa.py_buffer(decoded.tobytes())])],
                    ["id", "token_ids", "decoded"])

    encoded = (rows.mapInArrow(distinct_words, f"block string, bucket int, lengths {CELL}, words {CELL}")
               .repartition("bucket")
               .mapInArrow(encode_words, f"block string, bucket int, counts {CELL}, ids {CELL}")
               .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "counts", "ids"))).alias("encoded")))
    placed = rows.mapInArrow(positions, f"block string, doc_ids array<{id_type.simpleString()}>, bounds {CELL}, "
                                        f"codes {CELL}")
    return (placed.join(encoded, "block", "left")
            .mapInArrow(assemble, f"id {id_type.simpleString()}, token_ids array<int>, decoded binary")
            .withColumnRenamed("id", id_column))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number of tokens and digests of its ids and of the text decoded from them."""
    found = encode(read(spark, folder, "documents"), vocabulary())
    return found.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256)
                        .alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
