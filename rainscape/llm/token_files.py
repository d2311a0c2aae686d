"""Binary token files: each id in as few bits as the vocabulary needs.

Layout of a file, all numbers little-endian: packed blocks of ``BLOCK_IDS`` ids;
the byte offset of each block (u64, one more for the end); the documents' ids
(i64) and first places (u64, one more for the end); then a header of five u64:
bits of an id, ids in a block, number of ids, number of documents, and where the
block offsets start. Blocks unpack by themselves as numpy arrays, so any range
of ids is read without the rest.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainscape.llm.encoding import encoder
from rainscape.llm.frames import pieces, written
from rainscape.session import scratch_path

BLOCK_IDS = 1 << 16
_HEADER = 5 * 8
#: Stands for a missing document id, which sorts first.
_NO_ID = -(2**63)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2^bits in ``bits`` bits each, lowest bit first, padded to a whole byte."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    digits = (ids[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(digits.astype(np.uint8), bitorder="little").tobytes()


def unpack_ids(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block, as 32-bit integers."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype("<u4")
    digits = np.unpackbits(np.frombuffer(data, np.uint8), count=bits * count, bitorder="little")
    return digits.reshape(count, bits) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


class TokenFile:
    """Random access to a token file on any file system that pyarrow opens by its URI."""

    def __init__(self, uri: str) -> None:
        files, path = fs.FileSystem.from_uri(uri)
        self.file = files.open_input_file(path)
        size = self.file.size()
        self.bits, self.block, self.n_ids, self.n_docs, at = np.frombuffer(
            self.file.read_at(_HEADER, size - _HEADER), "<u8"
        ).tolist()
        table = np.frombuffer(self.file.read_at(size - _HEADER - at, at), "<i8")
        blocks = -(-self.n_ids // self.block) + 1
        self.offsets, self.doc_ids, self.starts = np.split(table, [blocks, blocks + self.n_docs])

    def ids(self, first: int, end: int) -> np.ndarray:
        """The ids from place ``first`` up to ``end``."""
        if first >= end:
            return np.zeros(0, "<u4")
        low, high = first // self.block, -(-end // self.block)
        data = self.file.read_at(int(self.offsets[high] - self.offsets[low]), int(self.offsets[low]))
        whole = [
            unpack_ids(
                data[self.offsets[b] - self.offsets[low] : self.offsets[b + 1] - self.offsets[low]],
                self.bits, min(self.block, self.n_ids - b * self.block),
            )
            for b in range(low, high)
        ]
        return np.concatenate(whole)[first - low * self.block : end - low * self.block]

    def close(self) -> None:
        self.file.close()


class _Writer:
    def __init__(self, uri: str, bits: int) -> None:
        files, path = fs.FileSystem.from_uri(uri)
        self.file, self.bits = files.open_output_stream(path), bits
        self.waiting, self.n_waiting, self.n_ids = [], 0, 0
        self.offsets, self.doc_ids, self.starts = [0], [], [0]

    def _flush(self, all_ids: bool) -> None:
        ids = np.concatenate([*self.waiting, np.zeros(0, "<u4")])
        while len(ids) >= BLOCK_IDS or all_ids and len(ids):
            data = pack_ids(ids[:BLOCK_IDS], self.bits)
            self.file.write(data)
            self.offsets.append(self.offsets[-1] + len(data))
            ids = ids[BLOCK_IDS:]
        self.waiting, self.n_waiting = [ids], len(ids)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        self.doc_ids.append(_NO_ID if doc_id is None else doc_id)
        self.starts.append(self.n_ids)
        if self.n_waiting >= BLOCK_IDS:
            self._flush(False)

    def close(self) -> None:
        self._flush(True)
        self.file.write(np.array([*self.offsets, *self.doc_ids, *self.starts], "<i8").tobytes())
        header = [self.bits, BLOCK_IDS, self.n_ids, len(self.doc_ids), self.offsets[-1]]
        self.file.write(np.array(header, "<u8").tobytes())
        self.file.close()


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode all texts, each followed by ``end_id``, into token files in ascending ``doc_id`` order.

    ``folder`` is a URI or path that all executors share. Returns the manifest:
    a row for each file with ``path, first_doc, start, n_ids``; ``start`` counts
    the ids of all earlier files. Only files in the manifest count: a repeated
    task writes a new file. Rows with equal ids stand together in any order, and
    rows without an id come first. Null texts are empty.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = encoder(tokenizer), end_id.to_bytes(4, "little")
        bits = max(1, (max(ids_of.tokenizer.get_vocab_size(), end_id + 1) - 1).bit_length())
        path, writer = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.tokens", None
        for batch in pieces(batches):
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                writer = writer or _Writer(path, bits)
                writer.add(doc, np.frombuffer(ids_of(text or "") + end, "<u4"))
        if writer:
            writer.close()
            first = writer.doc_ids[0]
            yield pa.RecordBatch.from_pydict({"path": [path], "first_doc": [first], "n_ids": [writer.n_ids]})

    manifest = written(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write, "path string, first_doc long, n_ids long"),
        "token-manifest",
    )
    earlier = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.select(
        "path", "first_doc", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("start"), "n_ids"
    )


def read_tokens(manifest: DataFrame) -> DataFrame:
    """The documents of all files: ``doc_id, start, n_tokens, ids``.

    ``ids`` holds little-endian unsigned 32-bit integers; ``start`` counts the
    ids of all earlier documents.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                file = TokenFile(path)
                first = 0
                while first < file.n_docs:
                    wanted = file.starts[first] + 16 * BLOCK_IDS
                    end = max(first + 1, int(np.searchsorted(file.starts, wanted, side="right")) - 1)
                    low = int(file.starts[first])
                    ids = file.ids(low, int(file.starts[end]))
                    places = file.starts[first : end + 1]
                    docs = file.doc_ids[first:end]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(docs, mask=docs == _NO_ID),
                            pa.array(places[:-1] + start),
                            pa.array(np.diff(places)),
                            pa.array([ids[a - low : b - low].tobytes() for a, b in zip(places, places[1:])], pa.binary()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                    first = end
                file.close()

    files = manifest.select("path", "start")
    spread = files.repartition(max(1, files.count()), "path")  # a number that Spark doesn't merge into few tasks
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_folder(docs: DataFrame) -> str:
    """A new folder for token files below the session's shared checkpoint folder."""
    folder = scratch_path(docs.sparkSession, "tokens")
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    return folder
