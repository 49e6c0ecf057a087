"""Token ids of a corpus in binary files: fixed-width bit packing with random access.

A vocabulary of 49,408 tokens needs 16 bits for an id, not 32 or 64. Ids are
packed in groups of 64, which fill exactly `width` 64-bit words, so packing and
unpacking are a few shifts over whole columns of a block. The layout of a file,
all numbers little-endian:

    blocks    ids of all documents, one after another; BLOCK_IDS ids a block, the last one shorter
    documents Arrow stream with each document's key and the number of ids up to its end
    offsets   unsigned 64-bit: first byte of every block, then the end of the last one
    trailer   TRAILER: width, ids a block, documents, ids, first byte of the two tables above, magic

Any range of ids is read by unpacking only the blocks that hold it.

Documents are written in ascending key order: Spark deals them out by key range,
so every task writes files of its own and their order is that of the corpus.
Every task attempt uses names of its own and only those of finished attempts are
listed, so lost executors leave no half file in the result.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnscope.llm.bpe import read_tokenizer
from churnscope.llm.warc import open_folder, read_at
from churnscope.sources.storage import materialize, run_dir

BLOCK_IDS = 1 << 16
GROUP = 64
#: A task starts another file beyond this many ids.
FILE_IDS = 1 << 28
TRAILER = struct.Struct("<IIQQQQ8s")
MAGIC = b"TOKENID1"
#: Words whose ids a Python worker remembers, and the longest one kept.
MEMORY, LONGEST = 1_000_000, 64

_U = np.uint64


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Ids below 2**width in `width` bits each; the last group of 64 is filled up with zeros."""
    groups = -(-len(ids) // GROUP)
    padded = np.zeros(groups * GROUP, dtype=_U)
    padded[: len(ids)] = ids
    columns = np.ascontiguousarray(padded.reshape(groups, GROUP).T)
    words = np.zeros((width, groups), dtype=_U)
    for k in range(GROUP):
        word, shift = divmod(k * width, 64)
        words[word] |= columns[k] << _U(shift)
        if shift + width > 64:
            words[word + 1] |= columns[k] >> _U(64 - shift)
    return words.T.astype("<u8").tobytes()


def unpack_ids(data: bytes, n: int, width: int) -> np.ndarray:
    """The first `n` ids of a packed block."""
    words = np.ascontiguousarray(np.frombuffer(data, dtype="<u8").reshape(-1, width).T)
    columns = np.empty((GROUP, words.shape[1]), dtype="<u4")
    mask = _U((1 << width) - 1)
    for k in range(GROUP):
        word, shift = divmod(k * width, 64)
        value = words[word] >> _U(shift)
        if shift + width > 64:
            value = value | words[word + 1] << _U(64 - shift)
        columns[k] = value & mask
    return columns.T.reshape(-1)[:n]


class TokenFileWriter:
    """One file in the making; blocks go out as soon as they are full."""

    def __init__(self, uri: str, width: int, key_type: pa.DataType, block_ids: int = BLOCK_IDS):
        files, path = open_folder(uri)
        files.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.uri, self.width, self.block_ids, self.key_type = uri, width, block_ids, key_type
        self.stream = files.open_output_stream(path)
        self.waiting, self.held = [], 0
        self.n_ids, self.keys, self.ends, self.offsets = 0, [], [], [0]

    def add(self, key: object, ids: np.ndarray) -> None:
        self.n_ids += len(ids)
        self.keys.append(key)
        self.ends.append(self.n_ids)
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= self.block_ids:
            self._write(whole=True)

    def _write(self, whole: bool) -> None:
        ids = np.concatenate([*self.waiting, np.zeros(0, np.uint32)])
        stop = len(ids) - len(ids) % self.block_ids if whole else len(ids)
        for start in range(0, stop, self.block_ids):
            data = pack_ids(ids[start : min(start + self.block_ids, stop)], self.width)
            self.stream.write(data)
            self.offsets.append(self.offsets[-1] + len(data))
        self.waiting, self.held = [ids[stop:].copy()], len(ids) - stop

    def close(self) -> dict[str, list]:
        self._write(whole=False)
        documents = pa.record_batch({"key": pa.array(self.keys, self.key_type), "end": pa.array(self.ends, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, documents.schema) as out:
            out.write_batch(documents)
        table = sink.getvalue().to_pybytes()
        self.stream.write(table + np.array(self.offsets, dtype="<u8").tobytes())
        tables_at = self.offsets[-1]
        self.stream.write(
            TRAILER.pack(self.width, self.block_ids, len(self.keys), self.n_ids, tables_at, tables_at + len(table), MAGIC)
        )
        self.stream.close()
        return {"file": [self.uri], "documents": [len(self.keys)], "ids": [self.n_ids]}


class TokenFile:
    """Random access to a written file."""

    def __init__(self, uri: str):
        files, path = open_folder(uri)
        self.file = files.open_input_file(path)
        size = self.file.size()
        if size < TRAILER.size:
            raise ValueError(f"no token file: {uri}")
        self.width, self.block_ids, n_docs, self.n_ids, documents_at, offsets_at, magic = TRAILER.unpack(
            read_at(self.file, size - TRAILER.size, TRAILER.size)
        )
        if magic != MAGIC:
            raise ValueError(f"no token file: {uri}")
        self.offsets = np.frombuffer(read_at(self.file, offsets_at, size - TRAILER.size - offsets_at), dtype="<u8").astype(np.int64)
        documents = pa.ipc.open_stream(read_at(self.file, documents_at, offsets_at - documents_at)).read_all().combine_chunks()
        self.keys = documents.column("key").combine_chunks() if n_docs else documents.column("key")
        self.ends = documents.column("end").to_numpy()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids number `start` up to `stop` of the file, as unsigned 32-bit integers."""
        stop = min(stop, self.n_ids)
        if start >= stop:
            return np.zeros(0, dtype="<u4")
        first, last = start // self.block_ids, (stop - 1) // self.block_ids
        data = read_at(self.file, int(self.offsets[first]), int(self.offsets[last + 1] - self.offsets[first]))
        parts, at = [], 0
        for block in range(first, last + 1):
            size = int(self.offsets[block + 1] - self.offsets[block])
            parts.append(unpack_ids(data[at : at + size], min(self.block_ids, self.n_ids - block * self.block_ids), self.width))
            at += size
        return np.concatenate(parts)[start - first * self.block_ids : stop - first * self.block_ids]

    def close(self) -> None:
        self.file.close()


class WordEncoder:
    """Ids of texts by the `tokenizers` library, which sees each word only once.

    Only for vocabularies that drop white space: there, no token reaches over
    it and a word's ids never depend on its neighbours.
    """

    def __init__(self, tokenizer_json: str):
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        pieces = self.library.pre_tokenizer.pre_tokenize_str("a b") if self.library.pre_tokenizer else []
        if [piece for piece, _ in pieces] != ["a", "b"]:
            raise ValueError("the tokenizer keeps white space")
        self.width = max(1, (max(self.library.get_vocab(with_added_tokens=True).values())).bit_length())
        self.known = _Words(self.library)

    def encode(self, text: bytes) -> bytes:
        """Little-endian unsigned 32-bit ids of a UTF-8 text."""
        return b"".join(map(self.known.__getitem__, text.split()))


class _Words(dict):
    """Ids by word, looked up in the library when a word is new."""

    def __init__(self, library: Tokenizer):
        super().__init__()
        self.library = library

    def __missing__(self, word: bytes) -> bytes:
        ids = np.array(self.library.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(word) <= LONGEST:
            if len(self) >= MEMORY:
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """An encoder whose remembered words serve all tasks of a Python worker."""
    return WordEncoder(tokenizer_json)


def write_token_files(
    docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode all texts into files, in ascending order of `key`; one row per file: file, number, documents, ids.

    `number` gives the order of the files. Every document ends with `end_id`,
    so a null or empty text has one id. A null key comes first; rows with equal
    keys are all kept, ordered by their text's hash. No rows give no files.
    """
    spark = docs.sparkSession
    target = f"{(folder or run_dir(spark)).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    shared = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("_text"))
    ordered = rows.repartitionByRange("_key").sortWithinPartitions("_key", F.xxhash64("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, file, n = TaskContext.get(), None, 0
        encoder = word_encoder(shared.value)
        width = max(encoder.width, end_id.bit_length())
        end = np.array([end_id], dtype="<u4").tobytes()

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"number": [(task.partitionId() << 32) + n], **file.close()})

        for batch in batches:
            keys = batch.column("_key")
            for k, value in enumerate(batch.column("_text")):
                if file is None:
                    name = f"{task.partitionId():06d}-{n:04d}-{task.taskAttemptId()}.ids"
                    file = TokenFileWriter(f"{target}/{name}", width, keys.type)
                file.add(keys[k].as_py(), np.frombuffer(encoder.encode(value.as_py()) + end, dtype="<u4"))
                if file.n_ids >= FILE_IDS:
                    yield closed()
                    file, n = None, n + 1
        if file is not None:
            yield closed()

    return materialize(ordered.mapInArrow(run, "number long, file string, documents long, ids long"))


def read_token_files(files: DataFrame, key: str = "doc_id", key_type: str = "long") -> DataFrame:
    """Documents of the listed files: key, `start` (ids of all documents before it), `n_tokens` and `ids` (unsigned 32-bit)."""
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["file"])
                starts = np.concatenate([[0], file.ends[:-1]])
                first = 0
                while first < len(starts):  # documents of about eight blocks at a time, or one longer document
                    last = max(first + 1, int(np.searchsorted(file.ends, starts[first] + 8 * file.block_ids, side="right")))
                    ids = file.read(int(starts[first]), int(file.ends[last - 1]))
                    bounds = np.append(starts[first:last], file.ends[last - 1]) - starts[first]
                    column = pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), last - first, [None, pa.py_buffer((4 * bounds).astype(np.int64)), pa.py_buffer(ids.tobytes())]
                    )
                    yield pa.RecordBatch.from_arrays(
                        [
                            file.keys.slice(first, last - first),
                            pa.array(starts[first:last] + row["before"], pa.int64()),
                            pa.array(np.diff(bounds), pa.int64()),
                            column.cast(pa.binary()),
                        ],
                        names=[key, "start", "n_tokens", "ids"],
                    )
                    first = last
                file.close()

    # Each file is read by a task of its own.
    parts = max(1, int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return placed.repartition(parts, "file").mapInArrow(run, f"`{key}` {key_type}, start long, n_tokens long, ids binary")


def token_file_digests(docs: DataFrame, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Write all documents to token files, read them back, and report every document's place with a CRC-32 of its ids."""
    read = read_token_files(write_token_files(docs, tokenizer_path, end_id), "doc_id", docs.schema["doc_id"].dataType.simpleString())
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
