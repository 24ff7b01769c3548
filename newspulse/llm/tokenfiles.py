"""Files of token ids: compressed blocks with checksums, and an index of documents."""

from __future__ import annotations

import io
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newspulse.llm.idcoder import BLOCK, decode_blocks, encode_blocks
from newspulse.llm.warc import open_store
from newspulse.llm.wordcache import ragged

# File: MAGIC, blocks, index, end.  Block: numbers in it, CRC-32 of these as 32-bit
# little-endian numbers, number of 32-bit words, words.  Index: zlib-packed ids
# of documents (64 bits each) and their numbers of tokens (32 bits each).
# The numbers of all blocks are those of ``fold``, one batch of texts after the other.
# End: where the index begins, its CRC-32, documents, tokens.
MAGIC = b"TOKENID2"
BLOCK_HEAD, BLOCK_HEAD_BYTES = "<III", 12
END, END_BYTES = "<QIQQ", 28
BLOCKS_AT_ONCE = 2048
BYTES_AT_ONCE = 16 << 20
END_ID = 0
WORDS_AT_ONCE, MAX_WORDS = 1000, 1_000_000
MARKS = ".,;:!?"
# The last two UTF-8 bytes of white space outside ASCII.  A few letters end in
# the same bytes; texts are not cut after these either, which does no harm.
OTHER_BLANKS = np.array([int.from_bytes(c.encode()[-2:]) for c in map(chr, range(128, 0x3001)) if c.isspace()], np.uint16)


def fold(found: np.ndarray, n_words: np.ndarray, n_ids: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of ids of each text, and numbers that hold these ids.

    ``found`` are the numbers of the texts' words in order of their first use,
    ``n_words`` counts those of each text, ``n_ids`` and ``ids`` hold the ids of
    each distinct word.  Word 0 is the end of a text.  The result has two sizes,
    the distinct words' ids, doubled and 1 more at the end of a word, and all
    texts' words: 0 for the next new one, else 1 more than its number.
    """
    n_ids, ids = np.concatenate([[1], n_ids]), np.concatenate([[END_ID], ids])
    text_ends = np.cumsum(n_words)
    words = np.insert(found + 1, text_ends, 0)
    is_new = np.diff(np.maximum.accumulate(words), prepend=0) > 0
    lengths = np.diff(np.cumsum(n_ids[words])[text_ends + np.arange(len(text_ends))], prepend=0)
    marked = 2 * ids
    marked[np.cumsum(n_ids) - 1] += 1
    return lengths, np.concatenate([[len(ids), len(words)], marked, np.where(is_new, 0, words + 1)]).astype("<u4")


def unfold(numbers: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of texts and the ids of the first batch that ``fold`` made, and what follows it.

    Without a whole batch, there are no texts and no ids.
    """
    sizes = numbers[:2].astype(int)
    if len(sizes) < 2 or len(numbers) < 2 + sizes.sum():
        return 0, numbers[:0], numbers
    marked, words, rest = np.split(numbers[2:], np.cumsum(sizes))
    ids, n_ids, is_new = marked >> 1, np.diff(np.flatnonzero(marked & 1), prepend=-1), words == 0
    words = np.where(is_new, np.cumsum(is_new), words.astype(int) - 1)
    return int((words == 0).sum()), ids[ragged((np.cumsum(n_ids) - n_ids)[words], n_ids[words])], rest


class TokenWriter:
    """Write documents' ids to a binary stream, a few million numbers at a time."""

    def __init__(self, out: io.RawIOBase):
        self.out, self.at = out, out.write(MAGIC) or len(MAGIC)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_tokens = 0
        self.doc_ids, self.lengths = [], []

    def write(self, doc_ids: np.ndarray, *words: np.ndarray) -> None:
        """Add documents whose texts have these ``words``, as ``fold`` takes them."""
        lengths, numbers = fold(*words)
        self.doc_ids.append(doc_ids.astype("<i8"))
        self.lengths.append(lengths.astype("<u4"))
        self.waiting.append(numbers)
        self.n_waiting += len(numbers)
        self.n_tokens += int(lengths.sum())
        if self.n_waiting >= BLOCK * BLOCKS_AT_ONCE:
            self._flush(self.n_waiting // BLOCK * BLOCK)

    def _flush(self, n: int) -> None:
        ids = np.concatenate([*self.waiting, np.empty(0, np.int32)]).astype("<u4")
        self.waiting, self.n_waiting = [ids[n:]], len(ids) - n
        for at in range(0, n, BLOCK * BLOCKS_AT_ONCE):
            part = ids[at : min(n, at + BLOCK * BLOCKS_AT_ONCE)]
            filled = np.zeros(-(-len(part) // BLOCK) * BLOCK, "<u4")
            filled[: len(part)] = part
            for i, words in enumerate(encode_blocks(filled.reshape(-1, BLOCK))):
                block = part[i * BLOCK : (i + 1) * BLOCK]
                packed = struct.pack(BLOCK_HEAD, len(block), zlib.crc32(block.tobytes()), len(words)) + words.astype("<u4").tobytes()
                self.out.write(packed)
                self.at += len(packed)

    def close(self) -> None:
        self._flush(self.n_waiting)
        doc_ids = np.concatenate([*self.doc_ids, np.empty(0, "<i8")])
        index = zlib.compress(doc_ids.tobytes() + np.concatenate([*self.lengths, np.empty(0, "<u4")]).tobytes())
        self.out.write(index + struct.pack(END, self.at, zlib.crc32(index), len(doc_ids), self.n_tokens))


def read_end(file: io.RawIOBase, size: int) -> tuple[int, int, int, int]:
    file.seek(size - END_BYTES)
    return struct.unpack(END, file.read(END_BYTES))


def read_tokens(file: io.RawIOBase, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, lengths and ids of a file, a few million ids at a time.

    Raises if a checksum is wrong.
    """
    file.seek(0)
    if file.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a file of token ids in this format")
    index_at, checksum, n_docs, _ = read_end(file, size)
    file.seek(index_at)
    index = file.read(size - END_BYTES - index_at)
    if zlib.crc32(index) != checksum:
        raise ValueError("damaged index of documents")
    index = zlib.decompress(index)
    doc_ids, lengths = np.frombuffer(index, "<i8", n_docs), np.frombuffer(index, "<u4", n_docs, 8 * n_docs)
    file.seek(len(MAGIC))
    at, rest, first = len(MAGIC), np.empty(0, "<u4"), 0
    while at < index_at:
        heads, words = [], []
        while at < index_at and len(heads) < BLOCKS_AT_ONCE:
            heads.append(struct.unpack(BLOCK_HEAD, file.read(BLOCK_HEAD_BYTES)))
            words.append(np.frombuffer(file.read(4 * heads[-1][2]), "<u4"))
            at += BLOCK_HEAD_BYTES + 4 * heads[-1][2]
        blocks = [row[:n] for row, (n, _, _) in zip(decode_blocks(words, BLOCK).astype("<u4", copy=False), heads)]
        if any(zlib.crc32(b.tobytes()) != c for b, (_, c, _) in zip(blocks, heads)):
            raise ValueError("damaged block of ids")
        rest = np.concatenate([rest, *blocks])
        n_texts, ids, rest = unfold(rest)
        while n_texts:
            last = first + n_texts
            yield doc_ids[first:last], lengths[first:last], ids
            first = last
            n_texts, ids, rest = unfold(rest)


def _blank(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def _after_blank(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether white space of any kind ends right before these places."""
    last, other = (data.take(at - i, mode="wrap") for i in (1, 2))
    return _blank(last) | np.isin(other * np.uint16(256) + last, OTHER_BLANKS)


class TextEncoder:
    """Ids of texts from a byte-level tokenizer, which sees each distinct word once.

    Words begin at ASCII white space that follows other characters and at marks
    that follow a letter.  No token reaches from one word into the next.  Words
    are remembered until there are ``MAX_WORDS``.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        # Tokens are written with one character for each byte, added ones as they are.
        sizes = {i: len(token) for token, i in tokenizer.get_vocab().items()}
        added = {i: token.content for i, token in tokenizer.get_added_tokens_decoder().items()}
        sizes |= {i: len(token.encode()) for i, token in added.items()}
        self._forget()
        self.marks = [ord(m) for m in MARKS if m not in "".join(added.values())]
        self.n_bytes = np.zeros(max(sizes) + 1, np.int64)
        self.n_bytes[list(sizes)] = list(sizes.values())

    def _forget(self) -> None:
        self.words, self.n_ids, self.ids = pa.array([], pa.large_binary()), np.empty(0, np.int64), np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The words of texts, none of them null, and the ids of each distinct word, as ``fold`` takes them."""
        texts = texts.cast(pa.large_string())
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        blanks = np.flatnonzero(_blank(data))
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[blanks[~_after_blank(data, blanks)]] = is_cut[ends] = True
        for mark in self.marks:
            at = np.flatnonzero(data == mark)
            last, other = (data.take(at - i, mode="wrap") | 32 for i in (1, 2))
            # A-Z, a-z, and U+00C0 to U+00FF but for the signs of multiplication and division.
            is_cut[at[((last >= 97) & (last <= 122)) | ((other == 0xE3) & (last >= 0xA0) & (last != 0xB7))]] = True
        cuts = np.flatnonzero(is_cut)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        words = words.dictionary_encode()
        n_words = np.diff(np.searchsorted(cuts, ends))
        return words.indices.to_numpy().astype(int), n_words, *self._look_up(words.dictionary)

    def _look_up(self, words: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each word, and all ids."""
        if len(self.words) > MAX_WORDS:
            self._forget()
        place = pc.index_in(words, value_set=self.words)
        is_new = place.is_null()
        new, known = words.filter(is_new), len(self.words)
        place = place.fill_null(0).to_numpy().astype(int)
        place[is_new.to_numpy(zero_copy_only=False)] = known + np.arange(len(new))
        n_ids, ids = self._encode_words(new)
        self.words = pa.concat_arrays([self.words, new])
        self.n_ids, self.ids = np.concatenate([self.n_ids, n_ids]), np.concatenate([self.ids, ids])
        n_ids = self.n_ids[place]
        return n_ids, self.ids[ragged((np.cumsum(self.n_ids) - self.n_ids)[place], n_ids)]

    def _encode_words(self, words: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words as one text, then tell their ids apart by the tokens' bytes."""
        if not len(words):
            return np.empty(0, np.int64), np.empty(0, np.int32)
        _, ends, data = words.buffers()
        ends, data = np.frombuffer(ends, np.int64, len(words) + 1), np.frombuffer(data, np.uint8)
        # Words that could merge with the one before begin a text of their own.
        begins = ends[:-1]
        apart = ~_blank(data[begins]) | _after_blank(data, begins)
        apart[::WORDS_AT_ONCE] = True
        joined = [data[a:b].tobytes().decode() for a, b in pairwise([*begins[apart], ends[-1]])]
        found = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.int32) for e in found])
        token_ends = np.cumsum(self.n_bytes[ids])
        last = np.searchsorted(token_ends, ends[1:])
        if token_ends[-1] != ends[-1] or (token_ends[last] != ends[1:]).any():
            raise ValueError("tokens do not end where words do: not a byte-level tokenizer")
        return np.diff(last, prepend=-1), ids


@lru_cache(1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of a tokenizer, kept for the next task of the same process."""
    return TextEncoder(Tokenizer.from_str(tokenizer_json))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str | None = None) -> None:
    """Tokenize ``docs`` and write the ids, in ascending order of ``doc_id``, to ``folder``.

    Every document, also a null or empty one, ends with id 0.  Spark deals the
    documents out by ranges of ``doc_id``; each task writes one file under a
    name of its own and then gives it the task's name, so a task that runs
    again replaces its file as a whole.  ``tokenizer_file`` defaults to
    ``byte_bpe_50k.json`` in the folder that the environment variable
    TOKENIZER_DIR names; only the driver reads it.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = text_encoder(tokenizer_json)
        store, base = open_store(folder)
        task = TaskContext.get()
        own = f"{base}/_writing-{task.taskAttemptId()}"
        with store.open_output_stream(own, compression=None) as out:
            writer = TokenWriter(out)
            for batch in batches:
                sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
                cuts = np.flatnonzero(np.diff(sizes // BYTES_AT_ONCE, prepend=0))
                for begin, end in pairwise(np.unique([0, *cuts, len(sizes)]).tolist()):
                    part = batch.slice(begin, end - begin)
                    doc_ids = pc.fill_null(part["doc_id"].cast(pa.int64()), np.iinfo(np.int64).min)
                    writer.write(doc_ids.to_numpy(), *encoder.encode(part["text"]))
            writer.close()
        store.move(own, f"{base}/part-{task.partitionId():05d}.ids")
        yield pa.RecordBatch.from_pydict({"tokens": [writer.n_tokens]})

    store, base = open_store(folder)
    store.create_dir(base, recursive=True)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(write, "tokens long").count()


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids`` of every document.

    ``start`` counts the ids of all documents before it.  Each task reads one
    file, a group of blocks at a time.  With ``with_ids`` false, ``ids`` is null.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.ids").load(folder).select("path", "length")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = open_store(folder)
        for frame in frames:
            names = [p.rpartition("/")[2] for p in frame["path"]]
            tokens = []
            for name, size in zip(names, frame["length"]):
                with store.open_input_file(f"{base}/{name}") as f:
                    tokens.append(read_end(f, int(size))[3])
            yield pd.DataFrame({"name": names, "size": frame["length"], "tokens": tokens})

    listed = sorted(files.mapInPandas(count, "name string, size long, tokens long").collect())
    starts = np.cumsum([0, *(r["tokens"] for r in listed)]).tolist()
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<long>"

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = open_store(folder)
        for name, size, start in (row for frame in frames for row in frame.itertuples(index=False, name=None)):
            with store.open_input_file(f"{base}/{name}") as f:
                for doc_ids, lengths, ids in read_tokens(f, size):
                    ends = np.cumsum(lengths, dtype=np.int64)
                    own = [ids[e - n : e] for e, n in zip(ends, lengths)]
                    yield pd.DataFrame(
                        {
                            "doc_id": doc_ids, "start": start + ends - lengths, "n_tokens": lengths.astype("int64"),
                            "ids_crc32": [zlib.crc32(x.tobytes()) for x in own], "ids": own if with_ids else None,
                        }
                    )
                    start += len(ids)

    rows = [(r["name"], r["size"], s) for r, s in zip(listed, starts)]
    table = spark.createDataFrame(rows, "name string, size long, start long")
    return table.repartitionByRange(max(1, len(rows)), "name").mapInPandas(read, schema)
