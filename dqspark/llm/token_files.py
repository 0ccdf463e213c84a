"""Token ids of documents in compressed binary files that can be read in parts.

A file is a run of independent zstandard frames.  Each frame holds whole documents:
their number, ids and token counts as 64-bit integers, then all token ids as
32-bit integers, little-endian.  Two skippable frames end the file: the first document id and the
number of tokens before each frame, then a seek table in the zstandard seekable format with each frame's
sizes and checksum.  Any zstandard reader can unpack such a file.
"""

from __future__ import annotations

import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from .shingles import text_bytes, word_blocks

INDEX_MAGIC, SEEK_MAGIC, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
#: Tokens after which a frame ends, and text bytes for which a file is planned.
FRAME_TOKENS = 1 << 18
FILE_BYTES = 32 << 20
#: Distinct words that a worker remembers, about 40 MB.
MOST_WORDS = 1_000_000

_BYTES = np.arange(256)
_ALNUM = ((_BYTES >= 48) & (_BYTES <= 57)) | (((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122))
_SIGNS = (_BYTES > 32) & (_BYTES < 127) & ~_ALNUM & (_BYTES != ord("'"))


class WordEncoder:
    """Encodes texts word by word and remembers the token ids of up to ``most_words`` distinct words, then starts anew.

    It suits tokenizers that fold case and never join characters across white space or between an
    ASCII letter or digit and a following sign.  Texts that hold an added token are encoded whole.
    """

    def __init__(self, path: str, most_words: int = MOST_WORDS):
        self.tokenizer, self.most_words = Tokenizer.from_file(path), most_words
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        # Hashes of the known words in ascending order, each with its place in the lists of starts and sizes.
        self.words, self.places = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.starts = self.sizes = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _learn(self, words: np.ndarray, texts: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))])
        at = np.searchsorted(self.words, words)
        self.places = np.insert(self.places, at, np.arange(len(self.sizes) - len(words), len(self.sizes)))
        self.words = np.insert(self.words, at, words)

    def _find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words and whether they are known."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return self.places[at], self.words[at] == words

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in text order, and the number of each text's; null and blank texts have none."""
        data, offsets = text_bytes(column)
        blocks = list(word_blocks(data, offsets, cut=(_ALNUM, _SIGNS)))
        if not blocks:
            return np.empty(0, np.uint32), np.zeros(len(column), np.int64)
        words, starts, ends = map(np.concatenate, zip(*blocks))
        if len(self.words) > self.most_words:
            self._forget()
        places, known = self._find(words)
        if not known.all():
            new = np.flatnonzero(~known)
            distinct, first = np.unique(words[new], return_index=True)
            self._learn(distinct, [data[a:b].tobytes().decode() for a, b in zip(starts[new[first]].tolist(), ends[new[first]].tolist())])
            places[new] = self._find(words[new])[0]
        sizes = self.sizes[places]
        before = np.cumsum(sizes) - sizes
        ids = self.ids[np.repeat(self.starts[places] - before, sizes) + np.arange(int(sizes.sum()))]
        text = np.searchsorted(offsets, starts, "right") - 1
        counts = np.bincount(text, sizes, len(column)).astype(np.int64)
        whole = data[int(offsets[0]):int(offsets[-1])].tobytes()
        if any(t.encode() in whole for t in self.added):
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for k, value in enumerate(column):
                if any(t in (value.as_py() or "") for t in self.added):
                    parts[k] = np.array(self.tokenizer.encode(value.as_py(), add_special_tokens=False).ids, np.uint32)
            ids, counts = np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))
        return ids, counts


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """The encoder that this worker process keeps over its tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


class FrameWriter:
    """Writes documents to an open binary stream in the module's format."""

    def __init__(self, out, frame_tokens: int = FRAME_TOKENS):
        self.out, self.frame_tokens = out, frame_tokens
        self.ids: list[int] = []
        self.tokens: list[np.ndarray] = []
        self.held = self.total = self.documents = 0
        self.index, self.seek = [], []

    def add(self, doc_id: int, tokens: np.ndarray) -> None:
        self.ids.append(doc_id)
        self.tokens.append(tokens)
        self.held += len(tokens)
        if self.held >= self.frame_tokens:
            self._end_frame()

    def _end_frame(self) -> None:
        sizes = np.fromiter(map(len, self.tokens), "<i8", len(self.tokens))
        content = b"".join([struct.pack("<q", len(sizes)), np.array(self.ids, "<i8").tobytes(), sizes.tobytes(), *(t.astype("<u4").tobytes() for t in self.tokens)])
        packed = zstandard.ZstdCompressor(level=1).compress(content)
        self.out.write(packed)
        self.index.append((self.ids[0], self.total))
        self.seek.append((len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        self.total += self.held
        self.documents += len(sizes)
        self.ids, self.tokens, self.held = [], [], 0

    def close(self) -> None:
        if self.ids:
            self._end_frame()
        index = np.array(self.index, "<i8").tobytes()
        self.out.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        table = np.array(self.seek, "<u4").tobytes() + struct.pack("<IBI", len(self.seek), CHECKSUMS, SEEKABLE)
        self.out.write(struct.pack("<II", SEEK_MAGIC, len(table)) + table)


def frame_table(source) -> list[tuple[int, int, int, int, int]]:
    """For each frame of an open file: offset, packed size, checksum, first document id and tokens before it."""
    end = source.size()
    source.seek(end - 9)
    frames, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    seek_start = end - 9 - 12 * frames
    source.seek(seek_start - 8 - 16 * frames)
    index = np.frombuffer(source.read(16 * frames), "<i8").reshape(-1, 2)
    source.seek(seek_start)
    seek = np.frombuffer(source.read(12 * frames), "<u4").reshape(-1, 3).astype(np.int64)
    offsets = np.cumsum(seek[:, 0]) - seek[:, 0]
    return [tuple(map(int, row)) for row in np.column_stack([offsets, seek[:, [0, 2]], index])]


def read_frame(source, offset: int, size: int, checksum: int) -> Iterator[tuple[int, np.ndarray]]:
    """Id and tokens of each document of a frame; a frame that fails its checksum raises an error."""
    source.seek(offset)
    content = zstandard.ZstdDecompressor().decompress(source.read(size))
    if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
        raise ValueError(f"the frame at byte {offset} is damaged")
    count = struct.unpack_from("<q", content)[0]
    ids, sizes = np.frombuffer(content, "<i8", 2 * count, 8).reshape(2, -1)
    tokens = np.frombuffer(content, "<u4", offset=8 + 16 * count)
    ends = np.cumsum(sizes)
    for doc_id, low, high in zip(ids.tolist(), (ends - sizes).tolist(), ends.tolist()):
        yield doc_id, tokens[low:high]


def read_documents(path: str, wanted: Iterable[int]) -> dict[int, np.ndarray]:
    """The tokens of the wanted documents of one file; only frames that can hold them are unpacked."""
    wanted = np.unique(np.fromiter(wanted, np.int64))
    store, name = pa.fs.FileSystem.from_uri(path)
    found = {}
    with store.open_input_file(name) as source:
        frames = frame_table(source)
        first = np.array([f[3] for f in frames], np.int64)
        # Repeats of an id may begin in the frame before.
        low, high = np.maximum(np.searchsorted(first, wanted, "left") - 1, 0), np.searchsorted(first, wanted, "right")
        for k in sorted({k for a, b in zip(low, high) for k in range(a, b)}):
            found.update((d, tokens) for d, tokens in read_frame(source, *frames[k][:3]) if d in wanted)
    return found


def _write(folder: str, tokenizer: str, end_id: int, frame_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
        store, root = pa.fs.FileSystem.from_uri(folder)
        name, final = f"{root}/.{uuid.uuid4().hex}", f"part-{part:06d}.tokens.zst"
        store.create_dir(root)
        with store.open_output_stream(name, compression=None) as out:
            writer = FrameWriter(out, frame_tokens)
            for batch in batches:
                for low in range(0, len(batch), 1000):
                    rows = batch.slice(low, 1000)
                    ids, counts = encoder.encode(rows.column(1))
                    ends = np.cumsum(counts)
                    for doc_id, a, b in zip(rows.column(0).to_pylist(), (ends - counts).tolist(), ends.tolist()):
                        writer.add(doc_id, np.append(ids[a:b], np.uint32(end_id)))
            writer.close()
        # A repeated task replaces its file by an equal one.
        store.move(name, f"{root}/{final}")
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [posixpath.join(folder, final)], "documents": [writer.documents], "tokens": [writer.total]})
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", frame_tokens: int = FRAME_TOKENS, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write all documents in ascending id order; ``path, documents, tokens, start`` for each file.

    ``folder`` is a new folder that all executors reach; ``start`` counts the tokens of earlier files.  Null and empty texts have
    only the end id.  Rows without an id are left out; repeated rows are written repeatedly.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    files = max(1, -(-int(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // file_bytes))
    written = (texts.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
               .mapInArrow(_write(folder, tokenizer, end_id, frame_tokens), "part long, path string, documents long, tokens long").checkpoint())
    before = Window.partitionBy().orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.select("path", "documents", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def _frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            store, name = pa.fs.FileSystem.from_uri(row["path"])
            with store.open_input_file(name) as source:
                frames = frame_table(source)
            yield pa.RecordBatch.from_pylist([{"path": row["path"], "offset": f[0], "size": f[1], "checksum": f[2], "start": row["start"] + f[4]} for f in frames],
                                             pa.schema([("path", pa.string()), *((c, pa.int64()) for c in ("offset", "size", "checksum", "start"))]))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            store, name = pa.fs.FileSystem.from_uri(row["path"])
            rows, start = [], row["start"]
            with store.open_input_file(name) as source:
                for doc_id, tokens in read_frame(source, row["offset"], row["size"], row["checksum"]):
                    rows.append((doc_id, start, len(tokens), zlib.crc32(tokens.tobytes())))
                    start += len(tokens)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_digests(spark: SparkSession, files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read back from the files frame by frame."""
    width = spark.sparkContext.defaultParallelism
    frames = files.select("path", "start").repartition(width).mapInArrow(_frames, "path string, offset long, size long, checksum long, start long")
    return frames.repartition(width * 4).mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
