"""Token files: ids equal those of whole texts, codes are as short as can be, and files give back what was written."""

import heapq
import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cloudtally.llm import huffman, token_files
from cloudtally.session import scratch_path
from tests.llm.rows import documents, odd_documents, prose

FILES = {name: os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")}
PIECES = ["word", " ", "  ", "\n", "\t", "'s", "<|endoftext|>", "é", "中文", "12", "...", "\x85", "\xa0", " ", "\x1c", "\x0b", "👍"]


def whole(name: str, text: str) -> list[int]:
    tokenizer = Tokenizer.from_file(FILES[name])
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return token_files.TextEncoder(FILES["byte_bpe_50k.json"])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES)).map("".join), max_size=5))
def test_ids_are_those_of_whole_texts(encoder, texts):
    tokenizer = encoder.tokenizer
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [i.tolist() for i in encoder.encode(pa.array(texts, pa.string()))] == want


def shortest_total(counts: list[int]) -> int:
    """The total length of a Huffman code without a limit."""
    heap, total = list(counts), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        total += both
        heapq.heappush(heap, both)
    return total


def test_code_lengths():
    counts = np.random.default_rng(1).zipf(1.3, 900).clip(max=10**6)
    lengths = huffman.code_lengths(counts, 40)
    assert (counts * lengths).sum() == shortest_total(counts.tolist()) and (0.5**lengths).sum() == 1
    steep = np.array([1, 1, 2, 4, 8, 16, 32, 64])
    assert huffman.code_lengths(steep, 7).max() == 7
    possible = [np.array(x[::-1]) for x in itertools.combinations_with_replacement(range(1, 5), 8)]
    least = min((x * steep).sum() for x in possible if (0.5**x).sum() <= 1)
    limited = huffman.code_lengths(steep, 4)
    assert limited.max() == 4 and (0.5**limited).sum() == 1 and (limited * steep).sum() == least
    assert huffman.code_lengths(np.array([5])).tolist() == [1]
    with pytest.raises(ValueError):
        huffman.code_lengths(steep, 2)


def test_blocks_decode_by_themselves():
    rng = np.random.default_rng(2)
    ids = rng.geometric(0.01, 5000).astype(np.uint32)
    found, counts = np.unique(ids, return_counts=True)
    book = huffman.Codebook.canonical(found, huffman.code_lengths(counts))
    data, starts = huffman.Encoder(book).encode(ids)
    picked = np.array([7, 2])
    got = huffman.Decoder(book).decode(data, starts[picked], np.array([huffman.BLOCK_IDS, 3]))
    assert got.tolist() == [*ids[7 * 256 : 8 * 256], *ids[2 * 256 : 2 * 256 + 3]]


@pytest.mark.parametrize("name", FILES)
def test_round_trip(spark, monkeypatch, name):
    # Several pieces per text, so that their borders are covered.
    monkeypatch.setattr(huffman, "CHUNK_IDS", 1024)
    texts = {9 - i: prose(i, 1 + i * 300) for i in range(8)} | {40: None, 41: "", 42: "a  b \n", 43: "<|endoftext|> x"}
    path = scratch_path(spark, "test", "tokens")
    token_files.write_token_files(documents(spark, texts).repartition(5), path, FILES[name], end_id=7)
    got = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, text) in zip(got, sorted(texts.items()), strict=True):
        want = [*whole(name, text or ""), 7]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(want))
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        start += len(want)


def test_odd_rows(spark):
    docs = odd_documents(spark, "part", "ids", "start")
    docs = docs.unionByName(docs.limit(3).selectExpr("CAST(NULL AS LONG) AS doc_id", *docs.columns[1:]))
    for some in (docs, docs.limit(0)):
        path = scratch_path(spark, "test", "tokens")
        token_files.write_token_files(some, path, FILES["byte_bpe_50k.json"])
        got = sorted((r.start, r.n_tokens, r.doc_id or -1) for r in token_files.read_token_files(spark, path).collect())
        assert len(got) == some.count() and [g[2] for g in got] == sorted(g[2] for g in got)
        assert all(a + n == b for (a, n, _), (b, _, _) in zip(got, got[1:]))


def test_listing_of_all_documents(spark, tmp_path):
    texts = {5: prose(1, 40), 3: "", 8: prose(2, 700)}
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got, start = {r.doc_id: tuple(r)[1:] for r in token_files.encode_documents(spark, str(tmp_path)).collect()}, 0
    for doc_id, text in sorted(texts.items()):
        ids = np.array([*whole("byte_bpe_50k.json", text), 2], "<u4")
        assert got[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
