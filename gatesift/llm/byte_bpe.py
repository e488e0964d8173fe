"""Byte-level BPE encoding and decoding.

Natural text repeats its words, so each distinct word is encoded only once.
Tasks split their documents into words, in blocks of about 24 MiB of text, and
number the distinct words of a block.  From then on a document is a list of
word numbers, which never leave their positions.  The words go to the
partitions that own them (by hash).  The owner encodes each word once and answers
every block that asked, and the block replaces the numbers by the ids.

A word here is a run of non-space characters with the space before it, or a
run of white space, cut so that no token of the split pattern crosses a word
border.  Encoding word by word therefore gives the same ids as encoding the
whole text.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesift.llm.columns import read_documents, whole_text

#: How the rank files' vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters with Unicode's White_Space property, as \s means in the split pattern.
_WHITE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_WORD = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")

#: Text whose words are numbered together; a third of it where the text itself travels along.
BLOCK_BYTES = 24 * 1024 * 1024
#: Words whose ids a task remembers at a time.
KNOWN_WORDS = 500_000
#: Parts of all words, at most; each block sends one list of words to each.
MAX_OWNERS = 4096


def _pack(table: pa.Table) -> bytes:
    """A table as compressed bytes; whole columns at a time shrink far better than Spark's rows."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpack(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.Table]:
    """The rows in groups of about ``block_bytes`` of text."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            before = int(ends[start - 1]) if start else 0
            stop = min(len(batch), int(np.searchsorted(ends, before + block_bytes - size)) + 1)
            held.append(batch.slice(start, stop - start))
            size += int(ends[stop - 1]) - before
            start = stop
            if size >= block_bytes:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


#: The four bytes of a word number travel apart, as like bytes together shrink better.
_NUMBER_BYTES = ["byte0", "byte1", "byte2", "byte3"]


def _numbered(texts: pa.ChunkedArray, owners: int) -> tuple[list[pa.ListArray], pa.Array, np.ndarray]:
    """Each text as word numbers, byte by byte; the distinct words sorted by owner; and their owners.

    The k-th word of an owner has the number ``k * owners + owner``.  An owner's frequent words
    come first, which keeps most numbers small; words as frequent as each other are in order.
    """
    places: dict[str, int] = defaultdict(count().__next__)  # a new word takes the next number
    split = [np.fromiter(map(places.__getitem__, _WORD.findall(own.as_py())), np.int32) for own in texts]
    ends = pa.array(np.cumsum([0, *map(len, split)]), pa.int32())
    used = np.concatenate([np.empty(0, np.int32), *split])
    distinct = pa.array(list(places), pa.string())
    words = pa.table({
        "word": distinct,
        "owner": np.array([zlib.crc32(word.encode()) % owners for word in places], np.int32),
        "uses": np.bincount(used, minlength=len(distinct)),
    })
    order = pc.sort_indices(words, [("owner", "ascending"), ("uses", "descending"), ("word", "ascending")]).to_numpy()
    owner = words.column("owner").to_numpy()[order]
    number = np.empty(len(order), np.int32)
    number[order] = (np.arange(len(order)) - np.searchsorted(owner, owner)) * owners + owner
    by_byte = number[used].view(np.uint8).reshape(-1, 4).T
    return [pa.ListArray.from_arrays(ends, pa.array(np.ascontiguousarray(b))) for b in by_byte], distinct.take(pa.array(order)), owner


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of each token: one line per token, base64 bytes and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", keep_text: bool = True) -> DataFrame:
    """Adds ``token_ids`` to ``docs``: the ids of the whole text, without special tokens.

    Without ``keep_text`` the text column is left out of the result, so that
    Python sends back the ids alone.

    A null or empty text has no ids.  An existing column ``token_ids`` is
    replaced.  Repeated rows are encoded like any others.  ``docs`` should come
    from files or a checkpoint, so that a task that runs again reads the same rows.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c != "token_ids"]
    block_bytes = BLOCK_BYTES // 3 if keep_text else BLOCK_BYTES
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    owners = min(2 * partitions, MAX_OWNERS)
    # Plain names inside, so that no column of the table can clash with ours.
    dealt = docs.select(whole_text(text).alias("text"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns) if c != text])
    sent_back = [c for c in dealt.columns if keep_text or c != "text"]
    tokens = spark.sparkContext.broadcast(ranks)  # the vocabulary has a fixed size
    fields = ["block", "owner", "data"]  # the documents of a block have owner -1

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, table in enumerate(_blocks(batches, block_bytes)):
            block = (TaskContext.get().partitionId() << 32) + i
            numbers, words, owner = _numbered(table.column("text"), owners)
            asked, starts = np.unique(owner, return_index=True)
            table = table.select(sent_back)
            for name, part in zip(_NUMBER_BYTES, numbers):
                table = table.append_column(name, part)
            data = [_pack(table)]
            for start, end in zip(starts.tolist(), [*starts.tolist()[1:], len(words)]):
                data.append(_pack(pa.table({"words": words.slice(start, end - start)})))
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * len(data), pa.int64()), pa.array([-1, *asked.tolist()], pa.int32()), pa.array(data, pa.binary())], fields
            )

    def words_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A filter of Spark's would move below the shuffle, and all texts would be split twice.
        for batch in batches:
            yield batch.filter(pc.greater_equal(batch.column("owner"), 0))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens.value, special_tokens={}).encode_ordinary
        known: dict[str, bytes] = {}  # ids as four bytes each
        for batch in batches:
            answers = []
            for words in batch.column("data"):
                own = []
                if len(known) > KNOWN_WORDS:
                    known.clear()
                for word in _unpack(words.as_py()).column(0).to_pylist():
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = array("i", encode(word)).tobytes()
                    own.append(ids)
                ends = np.cumsum([0, *map(len, own)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(own), np.int32)))
                answers.append(_pack(pa.table({"ids": ids})))
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("owner"), pa.array(answers, pa.binary())], fields)

    def replace(sent: pa.Table, answers: pa.Table) -> pa.Table:
        (packed,) = sent.filter(pc.equal(sent.column("owner"), -1)).column("data").to_pylist()
        texts = _unpack(packed)
        answers = answers.sort_by("owner")
        known = [_unpack(ids.as_py()).column(0).combine_chunks() for ids in answers.column("data")]
        first = np.zeros(owners, np.int64)
        first[answers.column("owner").to_numpy()] = np.cumsum([0, *map(len, known)])[:-1]
        by_byte = [texts.column(name).combine_chunks() for name in _NUMBER_BYTES]
        number = np.stack([part.values.to_numpy() for part in by_byte], axis=1).view(np.int32).ravel()
        place = pa.array(first[number % owners] + number // owners)
        ids = pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *known]).take(place)
        by_text = pa.ListArray.from_arrays(ids.offsets.take(by_byte[0].offsets), ids.values)
        return texts.select(sent_back).append_column("token_ids", by_text)

    kinds = "block long, owner int, data binary"
    sent = dealt.mapInArrow(split, kinds).repartition(partitions, "block")
    answered = sent.mapInArrow(words_only, kinds).repartition(partitions, "owner").mapInArrow(answer, kinds)
    made = ", ".join(f"{name} {kind}" for name, kind in dealt.select(*sent_back).dtypes)
    encoded = sent.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(
        replace, ", ".join(filter(None, [made, "token_ids array<int>"]))
    )
    return encoded.select(
        *[F.col("text" if c == text else f"c{i}").alias(c) for i, c in enumerate(columns) if keep_text or c != text], "token_ids"
    )


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``decoded``, the bytes that ``token_ids`` stand for: a look-up in the table of token bytes.

    The table has a fixed size, so it is part of the expression and no Python
    runs beside the encoder.  An unknown id stands for nothing.
    """
    table = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token.hex()
    tokens = F.from_json(F.lit(json.dumps(table)), "array<string>")
    pieces = F.transform("token_ids", lambda number: F.get(tokens, number))
    return encoded.withColumn("decoded", F.unhex(F.array_join(pieces, "")))


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encodes the ``documents``, decodes them again and returns digests of both.

    ``tokenizers`` is the folder of the rank file, by default $TOKENIZER_DIR.
    """
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = encode_documents(read_documents(spark, folder).select("doc_id", "text"), ranks, keep_text=False)
    return decode_documents(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
