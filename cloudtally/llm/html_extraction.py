"""Extract the main text of web pages with a recurrent block labeller.

A page is cut into text blocks. A bidirectional LSTM reads them in page order,
each as a vector of its hashed tag path, its hashed words and a few figures,
and decides for every block whether it belongs to the article. Since it reads
the whole page in both directions, a block is judged by what stands around it.

There are no hand-made labels. The labeller learns from a bounded sample of
pages whose own markup says what a block is: elements and class names such as
``nav``, ``footer`` or ``comments`` against ``article`` or ``main``. In half of
the sample these names are hidden, so that it also learns to tell blocks apart
by their words, links, lengths and neighbours, as it must on pages without them.
Names of elements around the whole article, such as a form around everything,
say nothing about the blocks inside and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from os.path import commonprefix
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtally.llm.corpus import read
from cloudtally.llm.html_blocks import Block, blocks
from cloudtally.llm.lstm import BlockLabeller

# The labeller learns from at most this many pages, and from at most this many blocks in a row of each.
SAMPLE_PAGES = 600
SAMPLE_BLOCKS = 60
SEED = 41
# Pages that the labeller reads side by side, which bounds its memory.
PAGES_AT_ONCE = 500
PATH_BUCKETS = 48
WORD_BUCKETS = 32
FIGURES = 5
KEEP_FROM = 0.5

# Names of elements, classes and roles that hold no article text.
FURNITURE = frozenset(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs button comment comments consent cookie cookies copyright dialog "
    "disqus footer form login menu modal nav navbar navigation newsletter noscript notice pager pagination popup promo related replies "
    "reply search select share sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Names that hold the article. A header counts as furniture unless it is inside one of them.
ARTICLE = frozenset("article content entry main post story".split())


def markup_label(path: Sequence[str]) -> float:
    """What the names on a path say about a block: 1 article, 0 furniture, nan nothing."""
    inside = False
    for name in path:
        if name in FURNITURE or (name in ("header", "head") and not inside):
            return 0.0
        inside = inside or name in ARTICLE
    return 1.0 if inside else np.nan


def around_article(page: Sequence[Block]) -> tuple[str, ...]:
    """The start of the path that all blocks with an article's name share before that name.

    Without such names, all blocks of the page count. Elements with less than
    half of the page's text do not hold the article.
    """
    before = [b.path[: next(i for i, n in enumerate(b.path) if n in ARTICLE)] for b in page if not ARTICLE.isdisjoint(b.path)]
    shared = tuple(commonprefix(before or [b.path for b in page]))
    total = sum(len(b.text) for b in page)
    while shared and 2 * sum(len(b.text) for b in page if b.path[: len(shared)] == shared) < total:
        shared = shared[:-1]
    return shared


def own_paths(page: Sequence[Block]) -> list[tuple[str, ...]]:
    """The blocks' paths without the names around the whole article."""
    shared = around_article(page)
    return [b.path[len(shared) :] if b.path[: len(shared)] == shared else b.path for b in page]


def describe(pages: Sequence[Sequence[Block]], hidden: Sequence[bool] | None = None) -> np.ndarray:
    """One feature row per block of all pages; where ``hidden``, telling names on paths are left out."""
    path_rows, path_buckets, word_rows, word_buckets, figures = [], [], [], [], []
    row = 0
    for number, page in enumerate(pages):
        hide = hidden is not None and hidden[number]
        for at, ((text, _, linked), path) in enumerate(zip(page, own_paths(page), strict=True)):
            names = [n for n in path if n not in FURNITURE and n not in ARTICLE and n != "header"] if hide else path
            path_buckets += [crc32(n.encode()) % PATH_BUCKETS for n in names]
            path_rows += [row] * len(names)
            words = text.split(" ")
            word_buckets += [crc32(w.encode()) % WORD_BUCKETS for w in words]
            word_rows += [row] * len(words)
            figures.append((linked, np.log1p(len(words)) / 5, text[-1] in ".!?", at / len(page), (len(page) - at) / len(page)))
            row += 1
    paths, words = tally(path_rows, path_buckets, row, PATH_BUCKETS), tally(word_rows, word_buckets, row, WORD_BUCKETS)
    shares = words / np.maximum(1, words.sum(axis=1, keepdims=True))
    return np.concatenate([paths > 0, shares, np.array(figures)], axis=1).astype(np.float32)


def tally(rows: list[int], buckets: list[int], height: int, width: int) -> np.ndarray:
    """How often each bucket occurs in each row."""
    places = np.array(rows, dtype=np.int64) * width + np.array(buckets, dtype=np.int64)
    return np.bincount(places, minlength=height * width).reshape(height, width)


def train_labeller(pages: Sequence[str | None], seed: int = SEED) -> BlockLabeller:
    """Train on pages whose markup labels at least some blocks; without any, the labeller keeps every block."""
    rng = np.random.default_rng(seed)
    examples = []
    for number, html in enumerate(pages):
        page = blocks(html)
        labels = np.array([markup_label(path) for path in own_paths(page)])
        if len(page) and not np.isnan(labels).all():
            features = describe([page], [number % 2 == 1])
            first = int(rng.integers(0, max(1, len(page) - SAMPLE_BLOCKS + 1)))
            part = slice(first, first + SAMPLE_BLOCKS)
            examples.append((features[part], labels[part]))
    labeller = BlockLabeller(PATH_BUCKETS + WORD_BUCKETS + FIGURES)
    if examples:
        labeller.train(examples)
    else:
        labeller.score[:], labeller.constant[:] = 0, 1
    return labeller


def main_texts(labeller: BlockLabeller, pages: Sequence[str | None]) -> list[str]:
    """The article blocks of each page, in page order, one per line."""
    cut = [blocks(html) for html in pages]
    scores = iter(labeller.predict(describe(cut), np.array([len(p) for p in cut if p])) if any(cut) else ())
    return ["\n".join([b.text for b in page for score in (next(scores),) if score >= KEEP_FROM]) for page in cut]


def extract_text(pages: DataFrame, sample: int = SAMPLE_PAGES, seed: int = SEED) -> DataFrame:
    """``pages`` with a column ``text``, the main text of ``html``; a column of that name is replaced.

    ``pages`` needs ``page_id`` and ``html``. Null and empty pages, and pages
    without an article, get an empty text. Repeated rows get equal texts. An
    empty table gives no rows.
    """
    rows = pages.count()
    chosen = pages.where(F.pmod(F.xxhash64(F.lit(seed), "page_id"), F.lit(max(rows, 1))) < int(sample * 0.9))
    labeller = train_labeller([r["html"] for r in chosen.select("html").limit(sample).collect()], seed)

    @F.pandas_udf("string")
    def main_text(html: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in html:
            parts = [batch.iloc[i : i + PAGES_AT_ONCE].tolist() for i in range(0, len(batch), PAGES_AT_ONCE)]
            yield pd.Series([text for part in parts for text in main_texts(labeller, part)], dtype=object)

    return pages.withColumn("text", main_text("html"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extract_text(read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
