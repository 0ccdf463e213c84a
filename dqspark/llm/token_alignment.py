"""How the tokens of two tokenizers correspond, with counts over a whole corpus.

Both tokenizers cut the same bytes.  Where tokens of both end, a group ends; tokens whose bytes overlap are linked.  A pair of
token ids is counted by how many links hold it in all documents, and each document learns the counts of its own links.
The pairs of all documents are far too many for memory, so they are counted outside of it:

1. *Runs*: a task aligns documents until it holds enough links, sorts them by pair and document and writes them as one file.  A
   file has a part for each group of ids of the second tokenizer, in compressed frames.
2. *Merge*: the pair counts of up to 64 runs are merged by a heap, part by part, until one run is left.  Pairs are
   in order of the second tokenizer's ids, so each id's highest count is known as soon as its last pair has passed.
3. *Stream back*: each run is read again beside the merged counts, and its documents add up what their links are worth.

All files lie in a shared folder.  A repeated task writes files of its own, and only those of finished tasks are read.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import row_slices

#: Groups of ids of the second tokenizer that are counted apart from each other.
PARTS = 32
#: Links after which a task ends a run, and pairs in a frame of counts.
RUN_LINKS = 6_000_000
FRAME_PAIRS = 1 << 16
#: Runs that are merged at once.
FAN_IN = 64
CHUNK_BYTES = 1 << 20

#: How the byte-level tokenizer cuts a text before it joins bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_letters() -> dict[str, int]:
    """The letter by which a byte-level vocabulary writes each byte: itself if it is visible, else the next from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class TokenizerPair:
    """Both tokenizers, with the bytes of each token id.

    The first is read from the ``tokenizers`` library's file of a byte-level BPE, whose ids follow the order of its merges; the second is a
    ``sentencepiece`` model that puts a space before each text.
    """

    def __init__(self, path_a: str, path_b: str):
        with open(path_a, encoding="utf-8") as file:
            known = json.load(file)
        letters, special = byte_letters(), {t["content"] for t in known["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, piece)): k for piece, k in known["model"]["vocab"].items() if piece not in special}
        self.a = tiktoken.Encoding("first", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for piece, k in ranks.items():
            self.bytes_a[k] = piece
        pieces = ((k, self.b.id_to_piece(k)) for k in range(self.b.get_piece_size()))
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in pieces]
        self.length_a, self.length_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (self.bytes_a, self.bytes_b))
        # Every id as text with each sign that can follow it.
        self.most = max(len(self.bytes_a), len(self.bytes_b))
        self.written = np.array([f"{k}{sign}" for sign in ",|;" for k in range(self.most)], object)
        # Pair keys put the parts first, then the second tokenizer's ids.
        self.part_span = -(-len(self.bytes_b) // PARTS) * len(self.bytes_a)

    def tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """The ids of both, or none if the text is empty or a tokenizer doesn't keep its bytes."""
        if text:
            whole = b" " + text.encode()
            a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
            if b"".join(map(self.bytes_a.__getitem__, a)) == whole == b"".join(map(self.bytes_b.__getitem__, b)):
                return a, b
        return [], []

    def pair_keys(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return b % PARTS * self.part_span + b // PARTS * len(self.bytes_a) + a


_tokenizers: dict[tuple[str, str], TokenizerPair] = {}


def tokenizer_pair(path_a: str, path_b: str) -> TokenizerPair:
    """The tokenizers that this worker process keeps over its tasks."""
    if (path_a, path_b) not in _tokenizers:
        _tokenizers[path_a, path_b] = TokenizerPair(path_a, path_b)
    return _tokenizers[path_a, path_b]


def align(pair: TokenizerPair, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """For some texts: rows of token, group and link counts, digests of their groups, and the text and pair key of each link."""
    both = [pair.tokens(text) for text in texts]
    n_a, n_b = (np.fromiter((len(ids[side]) for ids in both), np.int64, len(both)) for side in (0, 1))
    a, b = (np.fromiter((k for ids in both for k in ids[side]), np.int64, int(n.sum())) for side, n in ((0, n_a), (1, n_b)))
    # All texts stand one after the other; a link is a stretch of bytes between two ends of tokens.
    ends_a, ends_b = np.cumsum(pair.length_a[a]), np.cumsum(pair.length_b[b])
    marks = np.zeros(int(ends_a[-1]) + 1 if len(a) else 1, np.uint8)
    marks[ends_a] = 1
    marks[ends_b] |= 2
    mark = marks[np.flatnonzero(marks)]
    is_a, is_b, is_both = mark & 1, mark >> 1, mark == 3
    of_a, of_b = np.cumsum(is_a, dtype=np.int64) - is_a, np.cumsum(is_b, dtype=np.int64) - is_b
    text_of_a, text_of_b = np.repeat(np.arange(len(both)), n_a), np.repeat(np.arange(len(both)), n_b)
    link_text = text_of_a[of_a]
    n_links, n_groups = np.bincount(link_text, minlength=len(both)), np.bincount(link_text[is_both], minlength=len(both))

    group = np.cumsum(is_both) - is_both
    group_a, group_b = group[is_a == 1], group[is_b == 1]
    end_a, end_b = of_a[is_both] + 1, of_b[is_both] + 1
    codes = np.empty(len(a) + len(b), np.int64)
    if len(a):
        at_a, at_b = np.arange(len(a)), np.arange(len(b))
        codes[at_a + np.concatenate([[0], end_b])[group_a]] = a + pair.most * (at_a + 1 == end_a[group_a])
        codes[at_b + end_a[group_b]] = b + 2 * pair.most * (at_b + 1 == end_b[group_b])
    written, ends = pair.written[codes].tolist(), np.cumsum(n_a + n_b).tolist()
    digests = [hashlib.sha256("".join(written[low:high])[:-1].encode()).hexdigest() if high > low else "" for low, high in zip([0, *ends], ends)]
    return np.stack([n_a, n_b, n_groups, n_links]), digests, link_text, pair.pair_keys(a[of_a], b[of_b])


def pack(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers as one compressed frame; bytes of equal weight stand together, as they are alike."""
    planes = [c.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def unpack(frame: bytes, columns: int) -> list[np.ndarray]:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(frame), np.uint8).reshape(columns, 8, -1)
    return [np.ascontiguousarray(p.T).view("<i8").reshape(-1) for p in planes]


class FrameFile:
    """A new file of frames in a shared folder; ``ends`` lists where each frame ends."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}"
        store, name = pa.fs.FileSystem.from_uri(self.path)
        store.create_dir(name.rsplit("/", 1)[0])
        self.out, self.ends = store.open_output_stream(name, compression=None), [0]

    def add(self, frame: bytes) -> None:
        self.out.write(frame)
        self.ends.append(self.ends[-1] + len(frame))


def read_frames(path: str, ends: list[int]) -> Iterator[bytes]:
    """The frames between neighbouring ``ends`` of a file."""
    store, name = pa.fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as source:
        for low, high in zip(ends, ends[1:]):
            source.seek(low)
            yield source.read(high - low)


def write_run(folder: str, pair: TokenizerPair, documents: list[np.ndarray], digests: list[str], links: np.ndarray) -> dict:
    """Write one run.  ``links`` holds each link's pair key and, in the lower 32 bits, its document's place in the run.

    The first frame describes the documents.  Then follow, for each part, a frame with the count of each pair and one with its documents.
    """
    out = FrameFile(folder)
    sums = np.frombuffer(bytes.fromhex("".join(d or "0" * 64 for d in digests)), "<i8").reshape(-1, 4).T
    out.add(pack(*np.concatenate(documents, axis=1), *sums))
    links.sort()
    first = np.flatnonzero(np.diff(links, prepend=-1))
    times, links = np.diff(first, append=len(links)), links[first]
    for part in range(PARTS):
        low, high = np.searchsorted(links, [part * pair.part_span << 32, (part + 1) * pair.part_span << 32])
        keys = links[low:high] >> 32
        start = np.flatnonzero(np.diff(keys, prepend=-1))
        total = np.add.reduceat(times[low:high], start) if len(start) else start
        out.add(pack(np.diff(keys[start], prepend=0), total))
        out.add(pack(np.repeat(np.arange(len(start)), np.diff(start, append=len(keys))), links[low:high] & 0xFFFFFFFF, times[low:high]))
    out.out.close()
    return {"path": out.path, "ends": out.ends}


def _runs(folder: str, path_a: str, path_b: str, run_links: int):
    """Rows ``path, ends`` of the runs written for Arrow batches ``doc_id, text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, held = tokenizer_pair(path_a, path_b), [[], [], []]
        count = links = 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([write_run(folder, pair, held[0], held[1], np.concatenate(held[2]))],
                                              pa.schema([("path", pa.string()), ("ends", pa.list_(pa.int64()))]))
        for batch in batches:
            ids, low = batch.column(0).to_numpy(zero_copy_only=False), 0
            for texts in row_slices(batch.column(1), CHUNK_BYTES):
                counts, digests, of, keys = align(pair, texts.to_pylist())
                held[0].append(np.concatenate([ids[None, low:low + len(texts)], counts]))
                held[1] += digests
                held[2].append((keys << 32) + of + count)
                low, count, links = low + len(texts), count + len(texts), links + len(keys)
                if links >= run_links:
                    yield flush()
                    held, count, links = [[], [], []], 0, 0
        if count:
            yield flush()
    return run


def counted_pairs(path: str, ends: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair keys in ascending order and their counts, frame by frame."""
    for frame in read_frames(path, ends):
        steps, counts = unpack(frame, 2)
        yield np.cumsum(steps), counts


def merge(streams: list[Iterator[tuple[np.ndarray, np.ndarray]]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """One stream with the summed counts of all; each stream has ascending keys, and so has the result.

    A heap holds the last key at hand of every stream.  Up to the smallest of them, no stream can bring more.
    """
    blocks, heap = {}, []

    def advance(k: int) -> None:
        for keys, counts in streams[k]:
            if len(keys):
                blocks[k] = keys, counts
                heapq.heappush(heap, (int(keys[-1]), k))
                return
        blocks.pop(k, None)

    for k in range(len(streams)):
        advance(k)
    while heap:
        bound, done = heap[0][0], []
        while heap and heap[0][0] == bound:
            done.append(heapq.heappop(heap)[1])
        taken = []
        for k, (keys, counts) in blocks.items():
            cut = int(np.searchsorted(keys, bound, "right"))
            taken.append((keys[:cut], counts[:cut]))
            blocks[k] = keys[cut:], counts[cut:]
        keys, counts = map(np.concatenate, zip(*taken))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        yield keys[first], np.add.reduceat(counts, first)
        for k in done:
            advance(k)


def in_frames(stream: Iterable[tuple[np.ndarray, np.ndarray]], side: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The stream in pieces of ``FRAME_PAIRS`` or more that end with the last pair of an id; an id's keys share their multiple of ``side``."""
    keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for more in stream:
        keys, counts = np.concatenate([keys, more[0]]), np.concatenate([counts, more[1]])
        cut = int(np.searchsorted(keys, keys[-1] // side * side))
        if cut >= FRAME_PAIRS:
            yield keys[:cut], counts[:cut]
            keys, counts = keys[cut:], counts[cut:]
    if len(keys):
        yield keys, counts


def _merged(folder: str, side: int):
    """Rows ``part, path, ends`` of merged runs for Arrow batches ``part, runs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                out = FrameFile(folder)
                for keys, counts in in_frames(merge([counted_pairs(r["path"], r["ends"]) for r in row["runs"]]), side):
                    out.add(pack(np.diff(keys, prepend=0), counts))
                out.out.close()
                yield pa.RecordBatch.from_pylist([{"part": row["part"], "path": out.path, "ends": out.ends}],
                                                 pa.schema([("part", pa.int32()), ("path", pa.string()), ("ends", pa.list_(pa.int64()))]))
    return run


def _documents(totals: dict[int, tuple[str, list[int]]], side: int):
    """The documents of the runs in Arrow batches ``path, ends``, with what their links are worth."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                frames = read_frames(row["path"], row["ends"])
                *columns, s0, s1, s2, s3 = unpack(next(frames), 9)
                best, worth = np.zeros(len(s0), np.int64), np.zeros(len(s0), np.int64)
                for part in range(PARTS):
                    keys = np.cumsum(unpack(next(frames), 2)[0])
                    of, document, times = unpack(next(frames), 3)
                    count, highest = np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
                    for all_keys, counts in counted_pairs(*totals[part]):
                        low, high = np.searchsorted(keys, all_keys[0]), np.searchsorted(keys, all_keys[-1], "right")
                        at = np.searchsorted(all_keys, keys[low:high])
                        first = np.flatnonzero(np.diff(all_keys // side, prepend=-1))
                        most = np.repeat(np.maximum.reduceat(counts, first), np.diff(first, append=len(counts)))
                        count[low:high], highest[low:high] = counts[at], (counts == most)[at]
                    np.add.at(worth, document, count[of] * times)
                    np.add.at(best, document, highest[of] * times)
                sums = np.stack([s0, s1, s2, s3], axis=1).astype("<i8").tobytes().hex()
                digests = [sums[64 * k:64 * k + 64] if n else "" for k, n in enumerate(columns[1].tolist())]
                yield pa.RecordBatch.from_arrays([*map(pa.array, (*columns, best, worth)), pa.array(digests, pa.string())],
                                                 [c.split()[0] for c in _RESULT.split(", ")])
    return run


def aligned_documents(docs: DataFrame, folder: str, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text",
                      run_links: int = RUN_LINKS, fan_in: int = FAN_IN) -> DataFrame:
    """For every document: its tokens by both tokenizers, groups, links, and what its links are worth.

    ``n_best`` counts the links whose pair is the most frequent one of its second id in the whole corpus, ties included;
    ``count_sum`` adds up the corpus-wide counts of all links.  ``groups_sha256`` is the digest of the groups, written as ``a1,a2|b1;a3|b2,b3``.
    ``folder`` is a new folder that all executors reach.  Null and empty texts, and those whose bytes a tokenizer doesn't
    keep, have no tokens.  Repeated rows count repeatedly; rows without an id are left out; other columns are not read.
    """
    spark, pair = docs.sparkSession, tokenizer_pair(path_a, path_b)
    side = len(pair.bytes_a)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    runs = texts.mapInArrow(_runs(folder, path_a, path_b, run_links), "path string, ends array<long>").checkpoint()
    number = F.xxhash64("path")
    # The counts of part k are frame 2k + 1 of a run.
    counts = runs.select("path", F.posexplode(F.transform(F.sequence(F.lit(1), F.lit(2 * PARTS - 1), F.lit(2)), lambda k: F.slice("ends", k + 1, 2))).alias("part", "ends"))
    left = runs.count()
    if not left:
        return spark.createDataFrame([], _RESULT)
    while True:
        groups = -(-left // fan_in)
        together = counts.groupBy("part", F.pmod(number, F.lit(groups)).alias("group")).agg(F.collect_list(F.struct("path", "ends")).alias("runs"))
        counts = (together.select("part", "runs").repartition(PARTS * groups)
                  .mapInArrow(_merged(folder, side), "part int, path string, ends array<long>").checkpoint())
        left = groups
        if groups == 1:
            break
    # One row for each part.
    totals = {r.part: (r.path, list(r.ends)) for r in counts.collect()}
    return runs.repartition(runs.count()).mapInArrow(_documents(totals, side), _RESULT)
