"""Turn a corpus into compact files of token ids, and read them back.

The files are a folder with three Parquet tables:

- ``documents``: a row per document in ascending order of ``doc_id``, with its
  ids as canonical Huffman code and the bit at which each block of ids starts,
- ``parts``: how many ids lie before each file of documents,
- ``codebook``: the code length of every id that occurs.

Code lengths come from the counts of all ids of the corpus. Spark writes the
files, so a task that is lost and run again leaves no trace, and any file system
that Spark knows will do.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cloudtally.llm import huffman
from cloudtally.llm.corpus import read
from cloudtally.session import scratch_path

END_ID = 2
WORDS_AT_ONCE = 1000
TEXTS_AT_ONCE = 16
# Words whose ids are remembered, before all are forgotten.
KNOWN_WORDS = 1_000_000
# Texts are taken in slices of about so many bytes, unless one alone is longer.
SLICE_BYTES = 8 << 20
# A space before any kind of white space or the end of a text.
OPEN_SPACE = r" ([\s\pZ\x0b\x1c-\x1f\x{85}]|$)"


def slices(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the sizes of its rows add up to about ``most``."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most)) + 1
    for first, last in pairwise([0, *cuts.tolist(), len(sizes)]):
        yield batch.slice(first, last - first)


class TextEncoder:
    """Token ids of texts, as the tokenizer gives them for each whole text.

    Byte-level tokenizers always start a new piece at a space before a word, so
    the ids of a text are those of its words. Each different word is then encoded
    only once, as long as it is remembered. Texts in which a space is followed by more
    white space, and other kinds of tokenizers, are encoded as a whole. Special
    tokens that are spelled out in a text are ordinary text.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        spec = json.loads(self.tokenizer.to_str())
        before = spec["pre_tokenizer"] or {}
        self.by_word = not spec["normalizer"] and before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"]
        self.forget()
        if self.by_word:
            # Byte-level tokens are spelled with one character per byte.
            vocabulary = self.tokenizer.get_vocab()
            self.id_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
            self.id_bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        out = []
        # The tokenizer keeps much more than the ids, so only a few of its results are held at once.
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            encoded = self.tokenizer.encode_batch_fast(texts[i : i + TEXTS_AT_ONCE], add_special_tokens=False)
            out += [np.array(e.ids, dtype=np.uint32) for e in encoded]
        return out

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, OPEN_SPACE) if self.by_word else pa.array([True] * len(texts), pa.bool_())
        out: list[np.ndarray] = [np.zeros(0, dtype=np.uint32)] * len(texts)
        for rows, encoded in (
            (np.flatnonzero(whole), self.ids(texts.filter(whole).to_pylist())),
            (np.flatnonzero(pc.invert(whole)), self.word_by_word(texts.filter(pc.invert(whole)))),
        ):
            for row, ids in zip(rows.tolist(), encoded, strict=True):
                out[row] = ids
        return out

    def learn(self, words: list[str]) -> None:
        """Keep the ids of words that follow a space.

        Many words are encoded in one go. Their ids are told apart by the number of bytes that each id stands for.
        """
        if len(self.known) + len(words) > KNOWN_WORDS:
            self.forget()
        new = [w for w in words if w not in self.known]
        if new:
            ids = np.concatenate(self.ids([" " + " ".join(new[i : i + WORDS_AT_ONCE]) for i in range(0, len(new), WORDS_AT_ONCE)]))
            sizes = np.fromiter((len(w.encode()) + 1 for w in new), dtype=np.int64, count=len(new))
            upto = np.searchsorted(np.cumsum(self.id_bytes[ids]), np.cumsum(sizes)) + 1
            self.known |= zip(new, range(len(self.known), len(self.known) + len(new)))
            self.word_ids = np.concatenate([self.word_ids, ids])
            self.word_sizes = np.concatenate([self.word_sizes, np.diff(upto, prepend=0)])

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.word_ids, self.word_sizes = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)

    def word_by_word(self, texts: pa.Array) -> list[np.ndarray]:
        if not len(texts):
            return []
        split = pc.split_pattern(texts, " ")
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        firsts = np.concatenate([[0], ends[:-1]])
        words = split.flatten()
        distinct = words.dictionary_encode()
        different = distinct.dictionary.to_pylist()
        self.learn(different)
        which = np.fromiter(map(self.known.__getitem__, different), dtype=np.int64, count=len(different))[distinct.indices.to_numpy()]
        # Only the first word of a text has no space before it.
        which[firsts] = len(self.known) + np.arange(len(texts))
        first_ids = self.ids(words.take(pa.array(firsts)).to_pylist())
        ids, sizes = np.concatenate([self.word_ids, *first_ids]), np.concatenate([self.word_sizes, [len(i) for i in first_ids]]).astype(np.int64)
        begin, count = (np.cumsum(sizes) - sizes)[which], sizes[which]
        upto = np.cumsum(count)
        return np.split(ids[np.repeat(begin - (upto - count), count) + np.arange(upto[-1])], upto[ends - 1][:-1])


def encode_texts(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id`` and ``ids``: each text's token ids and the end id, as little-endian unsigned 32-bit integers."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file)
        for batch in batches:
            for part in slices(batch, pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), SLICE_BYTES):
                ids = [i.astype("<u4").tobytes() + end for i in encoder.encode(part["text"])]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {dict(docs.dtypes)['doc_id']}, ids binary")


def as_ids(values: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(v.as_buffer(), dtype="<u4") for v in values)


def count_ids(encoded: DataFrame) -> DataFrame:
    """``id, count`` over all documents. Each task sends on one row per id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in as_ids(batch["ids"]):
                if len(ids) and ids.max() >= len(total):
                    total = np.concatenate([total, np.zeros(int(ids.max()) + 1 - len(total), dtype=np.int64)])
                np.add.at(total, ids, 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "count"])

    return encoded.select("ids").mapInArrow(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode ``text`` of every document and write the ids to the new folder ``path``.

    ``tokenizer_file`` must be readable on every executor. Other columns than
    ``doc_id`` and ``text`` are left out. Null and empty texts have only the end
    id. Rows that share an id are all written; null ids come first. An
    empty table gives files without documents. A text of any length is coded in
    pieces of fixed size.
    """
    spark = docs.sparkSession
    ids = scratch_path(spark, "corpus", "token-ids")
    encode_texts(docs, tokenizer_file, end_id).write.option("compression", "zstd").parquet(ids)
    encoded = spark.read.parquet(ids)
    # One row per different id: no more than the tokenizer knows.
    counts = count_ids(encoded).toPandas()
    lengths = huffman.code_lengths(counts["count"].to_numpy())
    book = huffman.Codebook.canonical(counts["id"].to_numpy(), lengths)
    codebook = list(zip(book.ids.tolist(), book.lengths.tolist()))
    spark.createDataFrame(codebook, "id long, length long").coalesce(1).write.parquet(f"{path}/codebook")

    doc_id = dict(docs.dtypes)["doc_id"]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = huffman.Encoder(book)
        for batch in batches:
            coded = [encoder.encode(ids) for ids in as_ids(batch["ids"])]
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": pa.array(pc.binary_length(batch["ids"]).to_numpy() // 4, pa.int64()),
                "data": pa.array([data for data, _ in coded], pa.binary()),
                "blocks": pa.array([blocks for _, blocks in coded], pa.list_(pa.int64())),
            }
            yield pa.RecordBatch.from_pydict(columns)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            upto = before + np.cumsum(batch["n_tokens"].to_numpy())
            before = int(upto[-1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(upto), part), pa.int32()), pa.array(upto - batch["n_tokens"].to_numpy(), pa.int64())],
                [*batch.schema.names, "part", "start"],
            )

    # Only coded ids, about a quarter of the plain ones, travel to their file.
    schema = f"doc_id {doc_id}, n_tokens long, data binary, blocks array<long>"
    in_order = encoded.mapInArrow(code, schema).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    in_order.mapInArrow(place, f"{schema}, part int, start long").write.parquet(f"{path}/documents")
    # One row per file: the window without partitions runs over these alone.
    parts = spark.read.parquet(f"{path}/documents").groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    parts.select("part", before.alias("before")).coalesce(1).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files.

    ``start`` counts the ids of all documents before it. ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    codebook = spark.read.parquet(f"{path}/codebook").toPandas()
    book = huffman.Codebook.canonical(codebook["id"].to_numpy(), codebook["length"].to_numpy())
    documents = spark.read.parquet(f"{path}/documents")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = huffman.Decoder(book)
        for batch in batches:
            ids = decode_documents(decoder, batch)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["part"], batch["start"], batch["n_tokens"], pa.array(ids, pa.binary())],
                ["doc_id", "part", "start", "n_tokens", "ids"],
            )

    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, part int, start long, n_tokens long, ids binary"
    return (
        documents.mapInArrow(unpack, schema)
        .join(spark.read.parquet(f"{path}/parts"), "part")
        .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
    )


def decode_documents(decoder: huffman.Decoder, batch: pa.RecordBatch) -> list[bytes]:
    """The ids of each document. Many short documents are decoded together, a very long one by itself."""
    out: list[bytes] = []
    for some in slices(batch, batch["n_tokens"].to_numpy(), huffman.CHUNK_IDS):
        ids_of, data, blocks = some["n_tokens"].to_numpy(), some["data"].to_pylist(), pc.list_value_length(some["blocks"]).to_numpy()
        before = 8 * (np.cumsum([0, *map(len, data)])[:-1])
        starts = some["blocks"].flatten().to_numpy() + np.repeat(before, blocks)
        counts = np.full(len(starts), huffman.BLOCK_IDS)
        counts[np.cumsum(blocks) - 1] = ids_of - huffman.BLOCK_IDS * (blocks - 1)
        ids = decoder.decode(b"".join(data), starts, counts)
        out += [i.astype("<u4").tobytes() for i in np.split(ids, np.cumsum(ids_of)[:-1])]
    return out


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, and list what the files hold: place, length and checksum of each one's ids."""
    path = scratch_path(spark, "corpus", "token-files")
    write_token_files(read(spark, data_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
