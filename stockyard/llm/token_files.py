"""Token ids of a corpus in compressed, searchable files: one wavelet matrix per shard.

A shard holds the ids of consecutive documents as bit-planes, one for each bit
of an id, most significant first; each plane is ordered by the planes above it.
With the counts of ones stored along each plane, any id can be read, counted or
located without decoding the rest.  Shards are rows of Parquet files, so they
live in any store that Spark reaches, are written atomically, and a reader
fetches only the columns it needs.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.llm.words import word_encoder
from stockyard.session import new_run_dir
from stockyard.sources.tables import read_table

END_ID = 1
#: A shard closes when it holds this many ids; a document is never split.
SHARD_IDS = 4_000_000
#: Bits between two stored counts of ones.
RANK_BITS = 4096

SHARD = pa.schema([("shard", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary()))])
SHARD_DDL = "shard long, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>, ranks array<binary>"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WaveletMatrix:
    """Bit-planes of a sequence of ids, with access, rank and select."""

    def __init__(self, n: int, planes: list[bytes], ranks: list[bytes]):
        self.n, self.depth = n, len(planes)
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, np.uint32) for r in ranks]
        self.zeros = [n - self._ones(k, n) for k in range(self.depth)]

    @staticmethod
    def build(ids: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        planes, ranks = [], []
        for bit in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            ones = (ids >> ids.dtype.type(bit)) & ids.dtype.type(1) == 1
            packed = np.packbits(ones, bitorder="little")
            counts = np.add.reduceat(np.bitwise_count(packed).astype(np.uint32), np.arange(0, len(packed), RANK_BITS // 8)) if len(packed) else np.empty(0, np.uint32)
            planes.append(packed.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32).tobytes())
            ids = np.concatenate([ids[~ones], ids[ones]])
        return planes, ranks

    def _bit(self, plane: int, at: int) -> int:
        return int(self.planes[plane][at >> 3] >> (at & 7)) & 1

    def _ones(self, plane: int, end: int) -> int:
        """Ones of a plane before a position."""
        block = end // RANK_BITS
        part = self.planes[plane][block * RANK_BITS // 8 : (end + 7) // 8]
        total = int(self.ranks[plane][block]) + int(np.bitwise_count(part).sum())
        return total - (int(part[-1] >> (end & 7)).bit_count() if end & 7 else 0)

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for k in range(self.depth):
            bit, ones = self._bit(k, at), self._ones(k, at)
            value, at = value * 2 + bit, self.zeros[k] + ones if bit else at - ones
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        start = 0
        if value >> self.depth:
            return 0, 0
        for k in range(self.depth):
            a, b = self._ones(k, start), self._ones(k, end)
            start, end = (self.zeros[k] + a, self.zeros[k] + b) if value >> (self.depth - 1 - k) & 1 else (start - a, end - b)
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of an id before a position."""
        start, stop = self._range(value, self.n if end is None else end)
        return stop - start

    def locate(self, value: int) -> np.ndarray:
        """Positions of all occurrences of an id, ascending."""
        start, stop = self._range(value, self.n)
        at = np.arange(start, stop)
        for k in reversed(range(self.depth)):
            ones = np.unpackbits(self.planes[k], count=self.n, bitorder="little").astype(bool)
            at = np.flatnonzero(ones)[at - self.zeros[k]] if value >> (self.depth - 1 - k) & 1 else np.flatnonzero(~ones)[at]
        return at

    def decode(self) -> np.ndarray:
        """All ids, in order."""
        ids = np.zeros(self.n, np.uint32)
        for k in reversed(range(self.depth)):
            ones = np.unpackbits(self.planes[k], count=self.n, bitorder="little").astype(bool)
            upper = np.empty_like(ids)
            upper[~ones] = ids[: self.zeros[k]]
            upper[ones] = ids[self.zeros[k] :] | np.uint32(1 << (self.depth - 1 - k))
            ids = upper
        return ids


def _shards(tokenizer: str, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, parts, held = [], [], 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            planes, ranks = WaveletMatrix.build(ids.astype(np.uint16) if ids.max() < 2**16 else ids)
            row = {"shard": (part << 32) + number, "n_ids": len(ids), "doc_ids": doc_ids, "lengths": [len(p) // 4 for p in parts], "planes": planes, "ranks": ranks}
            return pa.RecordBatch.from_pylist([row], schema=SHARD)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                parts.append(encoder.encode(text.as_py() or "") + end)
                doc_ids.append(doc_id)
                held += len(parts[-1]) // 4
                if held >= SHARD_IDS:
                    yield close()
                    doc_ids, parts, held, number = [], [], 0, number + 1
        if parts:
            yield close()

    return build


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending doc_id order.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Null text is
    empty and leaves only its end id.  Rows without doc_id come first; rows that
    repeat one stand side by side.  An empty table gives files without shards.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_shards(tokenizer or default_tokenizer(), end_id), SHARD_DDL).write.option("compression", "zstd").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = WaveletMatrix(row["n_ids"], row["planes"], row["ranks"]).decode().astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            yield pa.RecordBatch.from_pydict({
                "shard": [row["shard"]] * len(ends), "doc_id": pa.array(row["doc_ids"], pa.int64()), "first": starts, "n_tokens": pa.array(row["lengths"], pa.int64()),
                "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            })


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``shard, doc_id, first`` (in the shard), ``n_tokens, ids`` (little-endian, 4 bytes each)."""
    return spark.read.parquet(path).mapInArrow(_documents, "shard long, doc_id long, first long, n_tokens long, ids binary")


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Occurrences of a token in each shard, from the counts alone."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [WaveletMatrix(r["n_ids"], r["planes"], r["ranks"]).count(token) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("shard"), pa.array(found, pa.int64())], ["shard", "n"])

    return spark.read.parquet(path).select("shard", "n_ids", "planes", "ranks").mapInArrow(count, "shard long, n long")


def token_files_digest(spark: SparkSession, path: str) -> DataFrame:
    """Place and checksum of every document in token files."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _documents(batches):
            yield batch.drop_columns(["ids"]).append_column("ids_crc32", pa.array([zlib.crc32(x) for x in batch.column("ids").to_pylist()], pa.int64()))

    files = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.select(F.col("shard").alias("of"), F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    found = files.mapInArrow(checksum, "shard long, doc_id long, first long, n_tokens long, ids_crc32 long")
    return found.join(bases, F.col("shard") == F.col("of")).select("doc_id", (F.col("base") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")


def token_files_query(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents table as token files and report on what they hold."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path)
    return token_files_digest(spark, path)
