"""Ranked full-text search of many queries over all documents.

Every task indexes its own documents in segments, for the terms that the queries ask for.
A segment is searched in two ways at once: the short lists of a query are summed term by
term into one accumulator per document, and these accumulators then count as one more
sorted list, with a bound of its own, next to the long lists. Those are walked document
by document, and whatever can't reach the results any more is skipped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.storage import stored
from wardline.llm.text import text_or_empty

RESULTS = 50
# distinct terms of the queries that are searched together
BLOCK_TERMS = 100_000
SEGMENT_POSTINGS = 1_000_000
# a list is short when it holds at most one document of this many
SHORT_LIST_SHARE = 32
WINDOW_DOCUMENTS = 4096
NO_ID = 2**63 - 1

SEGMENT_SCHEMA = "ids binary, lengths binary, terms binary, sizes binary, docs binary, counts binary"

# terms are runs of digits, letters and everything outside ASCII; only A-Z have a lower case here
_FOLDED = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)


def terms_of(text: str) -> list[bytes]:
    """The terms of a text in order, in UTF-8."""
    return text.encode().translate(_FOLDED).split()


@dataclass
class QueryBlock:
    """Queries that are searched together, as ids and lists of numbers into ``terms``."""

    ids: list[int | None]
    queries: list[list[int]]
    terms: dict[bytes, int]


def query_blocks(queries: DataFrame, block_terms: int) -> Iterator[QueryBlock]:
    """The queries in blocks of about ``block_terms`` distinct terms; only one block is held at a time."""
    block = QueryBlock([], [], {})
    for row in queries.select("item_id", text_or_empty(F.col("text"))).toLocalIterator():
        own = dict.fromkeys(terms_of(row[1]))
        block.ids.append(row[0])
        block.queries.append([block.terms.setdefault(term, len(block.terms)) for term in own])
        if len(block.terms) >= block_terms:
            yield block
            block = QueryBlock([], [], {})
    if block.ids:
        yield block


def index_documents(documents: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Segments of an inverted index: per term number its documents and how often each holds it."""

    def segment(ids: list[int], lengths: list[int], found: list[dict[int, int]]) -> list[bytes]:
        sizes = np.array([len(counts) for counts in found])
        term = np.fromiter((t for counts in found for t in counts), np.int32, sizes.sum())
        times = np.fromiter((n for counts in found for n in counts.values()), np.int32, sizes.sum())
        order = np.argsort(term, kind="stable")
        held, frequency = np.unique(term, return_counts=True)
        docs = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)[order]
        columns = [np.array(ids, np.int64), np.array(lengths, np.int64), held, frequency.astype(np.int32), docs, times[order]]
        return [column.tobytes() for column in columns]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split(" ")[0] for field in SEGMENT_SCHEMA.split(", ")]
        ids, lengths, found, postings = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = terms_of(text.as_py())
                if words:
                    counts = Counter(map(terms.get, words))
                    counts.pop(None, None)
                    ids.append(doc_id)
                    lengths.append(len(words))
                    found.append(counts)
                    postings += len(counts)
                if postings >= SEGMENT_POSTINGS:
                    yield pa.RecordBatch.from_arrays([pa.array([x]) for x in segment(ids, lengths, found)], names=names)
                    ids, lengths, found, postings = [], [], [], 0
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in segment(ids, lengths, found)], names=names)

    rows = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("bigint"), text_or_empty(F.col("text")))
    return rows.mapInArrow(index, SEGMENT_SCHEMA)


def _term_frequencies(index: DataFrame, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Number of documents, of all their terms, and per query term of the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency, totals = np.zeros(n_terms, np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for lengths, terms, sizes in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                own = np.frombuffer(lengths, np.int64)
                totals += [len(own), own.sum()]
                frequency[np.frombuffer(terms, np.int32)] += np.frombuffer(sizes, np.int32)
        held = np.flatnonzero(frequency)
        term = np.concatenate([[-2, -1], held])
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(np.concatenate([totals, frequency[held]]))], names=["term", "n"])

    counts = index.select("lengths", "terms", "sizes").mapInArrow(count, "term bigint, n bigint")
    found = dict(counts.groupBy("term").agg(F.sum("n")).toLocalIterator())
    return found.get(-2, 0), found.get(-1, 0), np.array([found.get(term, 0) for term in range(n_terms)])


class Segment:
    """A searchable part of the index: for every list its documents and what a match adds to their scores."""

    def __init__(self, columns: list[bytes], n_documents: int, n_terms: int):
        kinds = (np.int64, np.int64, np.int32, np.int32, np.int32, np.int32)
        self.ids, lengths, terms, sizes, self.docs, counts = map(np.frombuffer, columns, kinds)
        ends = np.cumsum(sizes)
        self.span = dict(zip(terms.tolist(), zip((ends - sizes).tolist(), ends.tolist(), strict=True), strict=True))
        norm = 50 + 50 * lengths * n_documents // n_terms
        times = counts.astype(np.int64)
        self.impact = 1_000_000_000 * times // (1000 * times + 20 * norm[self.docs])

    def lists(self, query: list[int], weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(documents, what they gain) for each term of the query that occurs here."""
        for term in query:
            if term in self.span and weights[term]:
                begin, end = self.span[term]
                yield self.docs[begin:end], weights[term] * self.impact[begin:end]


class TopResults:
    """The best ``size`` documents seen so far; of equal scores the smaller ids stay."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """A document below this score can't get in any more."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        best = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[best], ids[best]


def search_segment(segment: Segment, query: list[int], weights: np.ndarray, top: TopResults) -> None:
    """Add the segment's best documents for one query to ``top``."""
    n_docs = len(segment.ids)
    lists = list(segment.lists(query, weights))
    short = [x for x in lists if len(x[0]) * SHORT_LIST_SHARE <= n_docs]
    walked = [x for x in lists if len(x[0]) * SHORT_LIST_SHARE > n_docs]
    summed = np.zeros(n_docs, np.int64)
    for docs, gains in short:
        summed[docs] += gains
    touched = np.flatnonzero(summed)
    least = top.least()
    if len(touched):
        walked.append((touched, summed[touched]))
        if len(touched) >= top.size:
            least = max(least, int(np.partition(summed[touched], -top.size)[-top.size]))
    walked.sort(key=lambda x: int(x[1].max()))
    reach = np.cumsum([int(gains.max()) for _, gains in walked])  # what the lists up to each one can add together
    for begin in range(0, n_docs, WINDOW_DOCUMENTS):
        # documents that occur only in the first lists, which together stay below the results, are never looked at
        first = int(np.searchsorted(reach, least))
        scores = np.zeros(min(WINDOW_DOCUMENTS, n_docs - begin), np.int64)
        for docs, gains in walked[first:]:
            here = slice(*np.searchsorted(docs, (begin, begin + len(scores))))
            scores[docs[here] - begin] += gains[here]
        met = np.flatnonzero(scores)
        scores, met = scores[met], met + begin
        for at in range(first - 1, -1, -1):
            promising = scores + reach[at] >= least
            scores, met = scores[promising], met[promising]
            docs, gains = walked[at]
            place = np.minimum(np.searchsorted(docs, met), len(docs) - 1)
            scores = scores + np.where(docs[place] == met, gains[place], 0)
        good = scores >= least
        if good.any():
            top.add(scores[good], segment.ids[met[good]])
            least = max(least, top.least())


def search(
    documents: DataFrame, queries: DataFrame, results: int = RESULTS, block_terms: int = BLOCK_TERMS
) -> DataFrame:
    """The ``results`` best documents for each query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A document gains from every distinct term of the query that it holds, more for rare terms
    and for repeats, less the longer it is; all in whole numbers, so that ranks agree everywhere.
    Equal scores rank by ascending doc_id, null last. Repeated rows of either table count one by
    one. Null texts have no terms; queries without a match and empty tables give no rows. Other
    columns are ignored. Each block of queries reads the documents once.
    """
    found = documents.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for block in query_blocks(queries, block_terms):
        found = found.unionAll(_search_block(documents, block, results))
    return found


def _search_block(documents: DataFrame, block: QueryBlock, results: int) -> DataFrame:
    index = stored(index_documents(documents, block.terms), "search-segments")
    n_documents, n_terms, frequency = _term_frequencies(index, len(block.terms))
    weights = np.array(
        [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64
    )
    ids, queries = block.ids, block.queries

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = [TopResults(results) for _ in queries]
        for batch in batches:
            for row in range(batch.num_rows):
                segment = Segment([column[row].as_buffer() for column in batch.columns], n_documents, n_terms)
                for query, top in zip(queries, tops, strict=True):
                    search_segment(segment, query, weights, top)
        sizes = [len(top.ids) for top in tops]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.arange(len(queries)), sizes)),
                pa.array([ids[k] for k, n in enumerate(sizes) for _ in range(n)], pa.int64()),
                pa.array(np.concatenate([top.ids for top in tops])),
                pa.array(np.concatenate([top.scores for top in tops])),
            ],
            names=["query", "item_id", "doc_id", "score"],
        )

    found = index.mapInArrow(best, "query bigint, item_id bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= results)
        .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
