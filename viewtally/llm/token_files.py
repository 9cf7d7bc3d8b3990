"""Token ids of a corpus in word-aligned binary files.

Coding: Simple-8b.  A 64-bit word has a selector in its top 4 bits and 60 bits of payload, which hold the
next ids in equal numbers of bits: 60 ids of 1 bit up to 2 ids of 30 bits.  An id of more
than 30 bits escapes into a word of its own.  Ids are coded in blocks of 4,096.  The place of each block's
first word is stored, so that all blocks are encoded and decoded side by side in numpy.

A file is a row of segments.  A segment is the magic ``S8BT``, four zero bytes, five
unsigned 64-bit numbers (code words, blocks, ids, documents, bytes of document names), then the words, the
first word of each block, the end of each document's ids, and the document names as an Arrow stream.
All numbers are little-endian.  Files hold the documents in ascending order of their ids: in each
file, and from file to file by name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.llm.tokens import default_tokenizer, ids_crc32, text_encoder
from viewtally.llm.words import chunks
from viewtally.session import new_run_folder

#: Ids per word and bits per id, by selector.
SELECTORS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15),
             (3, 20), (2, 30), (1, 60)]
COUNTS = np.array([count for count, _ in SELECTORS])
BLOCK = 4096
MAGIC = b"S8BT\0\0\0\0"
FILE_BYTES = 64 << 20
END_ID = 1


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code words of unsigned ids, and the place of each block's first word."""
    if not len(ids):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros((blocks, BLOCK + 60), np.uint64)
    padded[:-1, :BLOCK] = ids[:(blocks - 1) * BLOCK].reshape(-1, BLOCK)
    sizes = np.full(blocks, BLOCK)
    sizes[-1] = len(ids) - (blocks - 1) * BLOCK
    padded[-1, :sizes[-1]] = ids[(blocks - 1) * BLOCK:]
    bits = np.frexp(padded.astype(np.float64))[1].astype(np.uint8)
    choice = np.full((blocks, BLOCK), len(SELECTORS) - 1, np.uint8)
    widest, span = bits, 1
    for selector in range(len(SELECTORS) - 2, -1, -1):
        count, most = SELECTORS[selector]
        while span < count:  # the greatest width among the next ``span`` ids
            step = min(span, count - span)
            widest = np.maximum(widest[:, :-step], widest[:, step:])
            span += step
        choice[widest[:, :BLOCK] <= most] = selector
    # Every block steps from one word's first id to the next word's.
    at, row, starts = np.zeros(blocks, np.int64), np.arange(blocks), []
    while len(row):
        starts.append((row, at))
        at = at + COUNTS[choice[row, at]]
        going = at < sizes[row]
        row, at = row[going], at[going]
    row = np.concatenate([r for r, _ in starts])
    at = np.concatenate([a for _, a in starts])
    order = np.argsort(row, kind="stable")
    row, at = row[order], at[order]
    selector = choice[row, at]
    words = selector.astype(np.uint64) << np.uint64(60)
    for k, (count, width) in enumerate(SELECTORS):
        picked = np.flatnonzero(selector == k)
        for j in range(count if len(picked) else 0):
            words[picked] |= padded[row[picked], at[picked] + j] << np.uint64(j * width)
    return words, np.searchsorted(row, np.arange(blocks)).astype(np.uint64)


def decode(words: np.ndarray, block_starts: np.ndarray, total: int) -> np.ndarray:
    """The ids of code words."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    begins = np.cumsum(counts) - counts
    block = np.searchsorted(block_starts, np.arange(len(words)), "right") - 1
    # The last word of a block may have room for more ids than are left.
    place = block * BLOCK + begins - begins[block_starts.astype(np.int64)][block]
    ids = np.zeros(total + 60, np.uint32)
    for k in range(len(SELECTORS) - 1, -1, -1):
        count, width = SELECTORS[k]
        picked = np.flatnonzero(selector == k)
        limit = np.minimum((block[picked] + 1) * BLOCK, total)
        for j in range(count if len(picked) else 0):
            inside = place[picked] + j < limit
            ids[place[picked][inside] + j] = (words[picked][inside] >> np.uint64(j * width)) & np.uint64((1 << width) - 1)
    return ids[:total]


def pack_segment(ids: np.ndarray, ends: np.ndarray, names: pa.Array) -> bytes:
    """Bytes of one segment: ids of some documents, where each one's ids end, and the document names."""
    words, blocks = encode(ids)
    sink = pa.BufferOutputStream()
    batch = pa.record_batch([names], ["id"])
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    named = sink.getvalue().to_pybytes()
    header = np.array([len(words), len(blocks), len(ids), len(ends), len(named)], "<u8")
    return b"".join([MAGIC, header.tobytes(), words.astype("<u8").tobytes(), blocks.astype("<u8").tobytes(),
                     ends.astype("<u8").tobytes(), named])


def read_segments(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Ids, document ends and document names of each segment in a file."""
    at = 0
    while at < len(content):
        if content[at:at + 8] != MAGIC:
            raise ValueError("not a token file")
        n_words, n_blocks, n_ids, n_docs, n_named = np.frombuffer(content, "<u8", 5, at + 8).tolist()
        numbers = np.frombuffer(content, "<u8", n_words + n_blocks + n_docs, at + 48)
        at += 48 + numbers.nbytes
        words, blocks, ends = np.split(numbers, [n_words, n_words + n_blocks])
        with pa.ipc.open_stream(pa.py_buffer(content[at:at + n_named])) as stream:
            names = stream.read_next_batch().column(0)
        at += n_named
        yield decode(words, blocks, n_ids), ends.astype(np.int64), names


def _write_files(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str,
                 end: int) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to files; a file appears under its name once it is whole."""
    store, path = fs.FileSystem.from_uri(folder)
    context = TaskContext.get()
    encoder = text_encoder(tokenizer)
    segments, size, total, number = [], 0, 0, 0

    def close_file() -> pa.RecordBatch:
        name = f"tokens-{context.partitionId():06d}-{number:05d}.s8b"
        draft = f"{path}/_{name}-{context.taskAttemptId()}"
        with store.open_output_stream(draft) as out:
            for segment in segments:
                out.write(segment)
        store.move(draft, f"{path}/{name}")
        return pa.record_batch([pa.array([name]), pa.array([total], pa.int64())], ["name", "n_ids"])

    for part in chunks(batches, "text"):
        ids, first = encoder.encode(part.column("text"), end)
        segments.append(pack_segment(ids, first[1:], part.column("id")))
        size, total = size + len(segments[-1]), total + len(ids)
        if size >= FILE_BYTES:
            yield close_file()
            segments, size, total, number = [], 0, 0, number + 1
    if segments:
        yield close_file()


def write_token_files(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text",
                      tokenizer: str | None = None, end_id: int = END_ID) -> dict[str, int]:
    """Encode whole texts, ``end_id`` after each, and write them in ascending order of document id.

    ``folder`` is a new, shared folder.  Returns for each file name how many ids lie in the files before it.
    Null and empty texts have the end id alone.  Rows without an id come first;
    rows that share an id lie side by side.  An empty table gives no files.  Other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    order = ["id", F.xxhash64("text")]
    path = tokenizer or default_tokenizer()
    store, inner = fs.FileSystem.from_uri(folder)
    store.create_dir(inner)
    files = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(lambda batches: _write_files(batches, folder, path, end_id), "name string, n_ids long")
             .collect())  # one row per 64 MB file
    before, total = {}, 0
    for name, count in sorted(map(tuple, files)):
        before[name] = total
        total += count
    return before


def _read_files(batches: Iterator[pa.RecordBatch], before: dict[str, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(*(batch.column(c) for c in ("path", "content")), strict=True):
            start = before[path.as_py().rpartition("/")[2]]
            for ids, ends, names in read_segments(content.as_py()):
                begins = np.append(0, ends[:-1])
                checks = [ids_crc32(ids[a:b]) for a, b in zip(begins, ends, strict=True)]
                yield pa.record_batch([names, pa.array(start + begins), pa.array(ends - begins),
                                       pa.array(checks, pa.int64())], ["id", "start", "n_tokens", "ids_crc32"])
                start += len(ids)


def read_token_index(spark: SparkSession, folder: str, before: dict[str, int], id_type: T.DataType) -> DataFrame:
    """Decode token files: each document's place in the corpus, its number of ids and their checksum."""
    schema = T.StructType([T.StructField("id", id_type), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids_crc32", T.LongType())])
    if not before:
        return spark.createDataFrame([], schema)
    return (spark.read.format("binaryFile").option("pathGlobFilter", "tokens-*.s8b").load(folder)
            .select("path", "content").mapInArrow(lambda batches: _read_files(batches, before), schema))


def token_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                tokenizer: str | None = None) -> DataFrame:
    """Write token files to a new folder beside the checkpoints, then read their index back."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "token-files")
    folder = folder if ":/" in folder else f"file://{folder}"
    before = write_token_files(docs, folder, id_column, text_column, tokenizer)
    return read_token_index(spark, folder, before, docs.schema[id_column].dataType).withColumnRenamed("id", id_column)
