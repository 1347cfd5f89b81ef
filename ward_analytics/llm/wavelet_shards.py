"""Token ids of a corpus in compressed files that can be searched as they are.

A file holds the ids of consecutive documents as a wavelet matrix: one plane of
bits per binary digit, each sorted stably by the digit before. Planes are cut
into compressed blocks with a running count of their ones, so a reader can
fetch the token at a position, count a token in a range or find its n-th
occurrence by opening a few blocks per plane.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from ward_analytics.llm.word_encoder import encoder_of
from ward_analytics.sources.storage import job_dir

MAGIC = b"WAVELET2"
BLOCK = 1 << 15
SHARD_TOKENS = 1 << 22
END_ID = 0


class WaveletFile:
    """The ids of one file; ``doc_ids`` and ``starts`` say which belong to which document."""

    def __init__(self, data: bytes) -> None:
        if data[:8] != MAGIC:
            raise ValueError("not a wavelet file")
        size = struct.unpack_from("<Q", data, 8)[0]
        head = json.loads(data[16 : 16 + size])
        self.data, self.n, self.planes = memoryview(data)[16 + size :], head["n"], head["planes"]
        self._docs, self._decompress = head["docs"], zstandard.ZstdDecompressor().decompress

    @staticmethod
    def pack(doc_ids: list, ids: list[np.ndarray]) -> bytes:
        """The file for documents and the ids of each."""
        rest = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.uint32)
        if not len(rest) or rest.max() < 1 << 16:
            rest = rest.astype(np.uint16)
        n, planes, parts, at, compress = len(rest), [], [], 0, zstandard.ZstdCompressor(level=1).compress
        for digit in range(int(rest.max()).bit_length() - 1 if n else -1, -1, -1):
            ends, ones, low, high = [], [], [], []
            # Places are much faster to select by than mixed bits are, if they fit into the processor's cache.
            for begin in range(0, n, BLOCK):
                block = rest[begin : begin + BLOCK]
                bits = block & block.dtype.type(1 << digit) != 0
                parts.append(compress(np.packbits(bits).tobytes()))
                at += len(parts[-1])
                ends.append(at)
                low.append(block[np.flatnonzero(~bits)])
                high.append(block[np.flatnonzero(bits)])
                ones.append(len(high[-1]))
            planes.append({"digit": digit, "zeros": n - sum(ones), "ends": ends, "ones": np.cumsum([0, *ones]).tolist()})
            rest = np.concatenate(low + high)
        lengths = zlib.compress(np.array([len(i) for i in ids], np.uint32).tobytes())
        names = zlib.compress(json.dumps(doc_ids).encode())
        docs = [at, at + len(lengths), at + len(lengths) + len(names)]
        head = json.dumps({"n": n, "planes": planes, "docs": docs}).encode()
        return b"".join([MAGIC, struct.pack("<Q", len(head)), head, *parts, lengths, names])

    @cached_property
    def starts(self) -> np.ndarray:
        lengths = np.frombuffer(zlib.decompress(self.data[self._docs[0] : self._docs[1]]), np.uint32)
        return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])

    @cached_property
    def doc_ids(self) -> list:
        return json.loads(zlib.decompress(self.data[self._docs[1] : self._docs[2]]))

    def _block(self, plane: int, block: int) -> np.ndarray:
        ends = self.planes[plane]["ends"]
        begin = ends[block - 1] if block else (self.planes[plane - 1]["ends"][-1] if plane else 0)
        return np.frombuffer(self._decompress(self.data[begin : ends[block]]), np.uint8)

    def _ones(self, plane: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        block, rest = divmod(at, BLOCK)
        ones = self.planes[plane]["ones"][block]
        return ones + int(np.unpackbits(self._block(plane, block), count=rest).sum()) if rest else ones

    def access(self, at: int) -> int:
        """The id at position ``at``."""
        value = 0
        for k, plane in enumerate(self.planes):
            block, rest = divmod(at, BLOCK)
            bit = self._block(k, block)[rest // 8] >> (7 - rest % 8) & 1
            ones = self._ones(k, at)
            at = plane["zeros"] + ones if bit else at - ones
            value |= int(bit) << plane["digit"]
        return value

    def _range(self, token: int, begin: int, end: int) -> tuple[int, int]:
        if token < 0 or self.planes and token >> self.planes[0]["digit"] + 1 or not self.planes and token:
            return 0, 0
        for k, plane in enumerate(self.planes):
            a, b = self._ones(k, begin), self._ones(k, end)
            begin, end = (plane["zeros"] + a, plane["zeros"] + b) if token >> plane["digit"] & 1 else (begin - a, end - b)
        return begin, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end``, or in the whole file."""
        begin, end = self._range(token, 0, self.n if end is None else end)
        return end - begin

    def locate(self, token: int, nth: int) -> int:
        """Position of the occurrence number ``nth`` (from 0) of ``token``."""
        begin, end = self._range(token, 0, self.n)
        if not 0 <= nth < end - begin:
            raise IndexError(f"{end - begin} occurrences")
        at = begin + nth
        for k in range(len(self.planes) - 1, -1, -1):
            plane, bit = self.planes[k], token >> self.planes[k]["digit"] & 1
            nth = at - plane["zeros"] if bit else at
            ones = np.array(plane["ones"])
            before = ones if bit else np.minimum(np.arange(len(ones)) * BLOCK, self.n) - ones
            block = int(np.searchsorted(before, nth, "right")) - 1
            bits = np.unpackbits(self._block(k, block), count=min(BLOCK, self.n - block * BLOCK))
            at = block * BLOCK + int(np.flatnonzero(bits == bit)[nth - before[block]])
        return at

    def all_ids(self) -> np.ndarray:
        """All ids in order, from the last plane up."""
        values = np.zeros(self.n, np.uint16 if not self.planes or self.planes[0]["digit"] < 16 else np.uint32)
        for k in range(len(self.planes) - 1, -1, -1):
            plane = self.planes[k]
            values[plane["zeros"] :] |= values.dtype.type(1 << plane["digit"])
            above = np.empty_like(values)
            for b, (before, until) in enumerate(pairwise(plane["ones"])):
                block = above[b * BLOCK : (b + 1) * BLOCK]
                bits = np.unpackbits(self._block(k, b), count=len(block)).view(bool)
                low = b * BLOCK - before
                block[np.flatnonzero(~bits)] = values[low : low + len(block) - (until - before)]
                block[np.flatnonzero(bits)] = values[plane["zeros"] + before : plane["zeros"] + until]
            values = above
        return values


def write_shards(docs: DataFrame, tokenizer: str, folder: str | None = None) -> DataFrame:
    """Write the ids of all documents in ascending doc_id order; returns part, number, file and n, its number of ids.

    Sorted by (part, number), the files follow each other. Every document ends
    with ``END_ID``; a null text has only that. Rows that share a doc_id are sorted
    by text. Each task writes files of about ``SHARD_TOKENS`` ids for its range of
    doc_ids, under new names, so that a repeated task leaves earlier files alone; the
    list, stored in ``folder`` too, names those that count. ``folder`` must be visible
    to all executors; by default it is a new one in the job's shared folder.
    """
    spark = docs.sparkSession
    folder = folder or job_dir(spark, "token-shards")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        encoder, names, ids, size, number = encoder_of(tokenizer), [], [], 0, 0
        end = np.array([END_ID], np.uint32)

        def flush() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.wavelet"
            with store.open_output_stream(f"{path}/{name}") as out:
                out.write(WaveletFile.pack(names, ids))
            return pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "number": pa.array([number], pa.int32()), "file": [f"{folder}/{name}"], "n": pa.array([size], pa.int64())})

        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.slice(begin, 500)
                for doc_id, found in zip(part.column(0).to_pylist(), encoder.encode([t or "" for t in part.column(1).to_pylist()]), strict=True):
                    names.append(doc_id)
                    ids.append(np.concatenate([found, end]))
                    size += len(ids[-1])
                    if size >= SHARD_TOKENS:
                        yield flush()
                        names, ids, size, number = [], [], 0, number + 1
        if names:
            yield flush()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.selectExpr("cast(doc_id as long) as doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(written, "part int, number int, file string, n long").write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def with_starts(files: DataFrame) -> DataFrame:
    """``files`` with start, the number of ids in all files before.

    Sums run within every part, and over one row for each part.
    """
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n").alias("size"))
    parts = parts.select("part", F.coalesce(F.sum("size").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    own = F.coalesce(F.sum("n").over(before.partitionBy("part").orderBy("number")), F.lit(0))
    return files.withColumn("own", own).join(parts, "part").select(*files.columns, (F.col("part_start") + F.col("own")).alias("start"))


def read_shards(files: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in the files of ``write_shards``, read from them alone.

    start counts the ids of all documents before it, over all files.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                store, path = fs.FileSystem.from_uri(file)
                with store.open_input_stream(path) as stream:
                    shard = WaveletFile(stream.read())
                ids, at = shard.all_ids().astype("<u4"), shard.starts
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(shard.doc_ids, pa.int64()), pa.array(at[:-1] + start), pa.array(np.diff(at)), pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_starts(files).select("file", "start").repartition(parts).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
