"""Exact best matches by BM25 over a sharded inverted index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import feather
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleswright.llm.storage import list_files, make_folder, open_file, stored, write_bytes
from saleswright.llm.words import slices, word_hashes
from saleswright.session import new_work_dir

K1, B = 1.2, 0.75
#: A shard is closed at this many words; smaller inputs are merged up to the least.
SHARD_WORDS, LEAST_SHARD_WORDS = 6_000_000, 4_000_000
BLOCK_QUERIES = 2_500
#: Words in at least one of so many texts of a shard are scored by matrix product.
COMMON_IN = 20
#: Numbers in a shard's table of common words, and scores held at a time.
TABLE_CELLS, SCORES_HELD = 6_000_000, 2_000_000
#: Stands for a null id inside a shard; sorts after all others.
_NO_ID = 2**63 - 1


def _terms(part: pa.RecordBatch):
    """Per text: its words, how often each occurs, and the text's length."""
    hashes, bounds = word_hashes(part.column("text"))
    hashes = hashes.view(np.int64)
    for a, b in zip(bounds, bounds[1:]):
        terms, n = np.unique(hashes[a:b], return_counts=True)
        yield terms, n.astype(np.int32), b - a


def _query_words(batches):
    """One row per text and distinct word."""
    for batch in batches:
        for part in slices(batch):
            terms, _, _ = zip(*_terms(part))
            at = pa.array(np.repeat(np.arange(len(terms)), [len(t) for t in terms]))
            yield pa.RecordBatch.from_arrays(
                [part.column("query_row").take(at), part.column("query_id").take(at), pa.array(np.concatenate(terms))],
                names=["query_row", "query_id", "term"],
            )


def _file(table: pa.Table) -> pa.Buffer:
    sink = pa.BufferOutputStream()
    feather.write_feather(table, sink, compression="zstd")
    return sink.getvalue()


def _columns(path: str) -> list[np.ndarray]:
    with open_file(path) as file:
        return [column.to_numpy() for column in feather.read_table(file).columns]


def _write_shard(path: str, texts: list) -> pa.RecordBatch:
    """Write the postings of ``texts`` by word; return each word's text count."""
    texts.sort(key=lambda text: text[0])
    doc_id, terms, n, length = zip(*texts)
    number = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in terms])
    term, n = np.concatenate(terms), np.concatenate(n)
    by_term = np.argsort(term, kind="stable")
    found, count = np.unique(term, return_counts=True)
    files = {
        "texts": {"doc_id": np.array(doc_id, np.int64), "length": np.array(length, np.int64)},
        "words": {"term": found, "texts": count},
        "postings": {"doc": number[by_term], "n": n[by_term]},
    }
    for kind, columns in files.items():
        write_bytes(f"{path}.{kind}", [_file(pa.table(columns))], TaskContext.get().taskAttemptId())
    return pa.RecordBatch.from_arrays([pa.array(found), pa.array(count)], names=["term", "texts"])


def _index(folder: str):
    def write(batches):
        part, shard, held, words = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for some in slices(batch):
                ids = some.column("doc_id").fill_null(_NO_ID).to_pylist()
                held += [(doc_id, *found) for doc_id, found in zip(ids, _terms(some))]
                words += sum(length for *_, length in held[-some.num_rows :])
                if words >= SHARD_WORDS:
                    yield _write_shard(f"{folder}/{part:05d}-{shard}", held)
                    shard, held, words = shard + 1, [], 0
        if held:
            yield _write_shard(f"{folder}/{part:05d}-{shard}", held)

    return write


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, end to end."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class ShardIndex:
    """One shard's postings, for queries made of the ``wanted`` words.

    ``wanted`` is sorted, ``weights`` are the weights of its words, and queries
    name their words by their place in it. A whole text shares a few words with
    nearly every other, so that bounds on groups of documents rule out hardly
    any: every document is scored. Words that many texts hold are columns of
    numbers, which a matrix product adds up for many queries at once, in single
    precision. The postings of all others are added one by one. Documents that
    may be among the best are then scored in double precision.
    """

    def __init__(self, path: str, wanted: np.ndarray, weights: np.ndarray, mean_length: float):
        self.doc_id, length = _columns(f"{path}.texts")
        terms, texts = _columns(f"{path}.words")
        self.docs, n = _columns(f"{path}.postings")
        norm = K1 * (1 - B + B * length / mean_length)
        at = np.searchsorted(terms, wanted)
        held = (np.append(terms, 0)[at] == wanted) & (at < len(terms))
        weight = np.zeros(len(terms))
        weight[at[held]] = weights[held]
        self.scores = n * (K1 + 1) / (n + norm[self.docs]) * np.repeat(weight, texts)
        size = np.where(held, np.append(texts, 0)[at], 0)
        self.end = np.append(np.cumsum(texts), 0)[at]
        self.start = self.end - size
        common = np.flatnonzero(size * COMMON_IN >= len(self.doc_id))
        common = common[np.argsort(-size[common], kind="stable")][: TABLE_CELLS // len(self.doc_id)]
        self.row = np.full(len(wanted), -1)
        self.row[common] = np.arange(len(common))
        self.table = np.zeros((len(self.doc_id), len(common)))
        posting = _ranges(self.start[common], self.end[common])
        self.rough = np.zeros(self.table.T.shape, np.float32)
        row, doc = np.repeat(np.arange(len(common)), size[common]), self.docs[posting]
        self.table[doc, row] = self.rough[row, doc] = self.scores[posting]

    def _rare(self, words: np.ndarray) -> np.ndarray:
        """The scores of all documents by those of a query's words that have no column."""
        words = words[self.row[words] < 0]
        posting = _ranges(self.start[words], self.end[words])
        return np.bincount(self.docs[posting], self.scores[posting], len(self.doc_id))

    def improve(self, best: list[tuple[np.ndarray, np.ndarray]], queries: list[np.ndarray], k: int):
        """Per query, the ``k`` best ids (ties: the smaller) and scores of ``best`` and this shard."""
        step = max(1, SCORES_HELD // len(self.doc_id))
        for first in range(0, len(queries), step):
            some = queries[first : first + step]
            asked = np.zeros((len(some), len(self.rough)), np.float32)
            for to, words in zip(asked, some):
                row = self.row[words]
                to[row[row >= 0]] = 1
            for (ids, scores), words, rough in zip(best[first : first + step], some, asked @ self.rough):
                rare = self._rare(words)
                total = rough + rare
                # A sum of so many numbers, none negative, is at most this share off.
                exact = 1 - min(1, (len(words) + 4) * 2.0**-23)
                least = (scores[-1] - 1e-9) * exact if len(ids) == k else 0
                doc = np.flatnonzero(total >= least if least > 0 else total)
                if len(doc) > k:
                    doc = doc[total[doc] >= np.partition(total[doc], -k)[-k] * exact**2]
                if not len(doc):
                    yield ids, scores
                    continue
                row = self.row[words]
                sure = rare[doc] + self.table[doc][:, row[row >= 0]].sum(1)
                ids, scores = np.concatenate([ids, self.doc_id[doc]]), np.concatenate([scores, np.round(sure, 9)])
                order = np.lexsort((ids, -scores))[:k]
                yield ids[order], scores[order]


def _search(folder: str, k: int, mean_length: float):
    """Search a task's queries in one shard after the other."""

    def search(batches):
        asked = [batch for batch in batches if batch.num_rows]
        if not asked:
            return
        asked = pa.Table.from_batches(asked).sort_by([("query_row", "ascending"), ("term", "ascending")])
        row, term, weight = (asked.column(c).to_numpy() for c in ("query_row", "term", "weight"))
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        # A word weighs the same in every query.
        wanted, first, word = np.unique(term, return_index=True, return_inverse=True)
        weights, asking = weight[first], asked.column("query_id").combine_chunks().take(pa.array(starts))
        queries = np.split(word.astype(np.int32), starts[1:])
        del asked, row, term, weight, first, word
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
        for path in list_files(folder, ".postings"):
            best = list(ShardIndex(path.removesuffix(".postings"), wanted, weights, mean_length).improve(best, queries, k))
        sizes = [len(ids) for ids, _ in best]
        ids = np.concatenate([ids for ids, _ in best])
        yield pa.RecordBatch.from_arrays(
            [
                asking.take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                pa.array(np.concatenate([np.arange(1, n + 1, dtype=np.int32) for n in sizes])),
                pa.array(ids, pa.int64(), mask=ids == _NO_ID),
                pa.array(np.concatenate([scores for _, scores in best])),
            ],
            names=["query_id", "rank", "doc_id", "score"],
        )

    return search


def most_similar(docs: DataFrame, asks: Column, k: int = 10) -> DataFrame:
    """For each text where ``asks`` holds, the ``k`` best matches in ``docs``.

    ``docs`` has ``doc_id`` and ``text``; ``asks`` is a condition on its rows.
    A query consists of all distinct words of its text. All texts are searched,
    the asking one included. Returns ``query_id``, ``rank`` (ties: the smaller
    id, null last), ``doc_id`` and ``score``. Texts without words have no
    matches.

    Each task writes the index of its own texts to the shared work folder, so
    postings are never shuffled. Document frequencies and lengths are those of
    all texts. A task takes a block of queries through all shards and keeps
    their best so far. The work grows with the queries times the texts.
    """
    texts = docs.select("doc_id", "text", F.coalesce(asks, F.lit(False)).alias("asks"))
    length = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    count, asking, words = texts.agg(F.count("*"), F.count_if("asks"), F.coalesce(F.sum(length), F.lit(0))).first()
    folder = new_work_dir(docs.sparkSession, "search-index")
    make_folder(folder)
    whole = texts.select("doc_id", "text").coalesce(1 + words // LEAST_SHARD_WORDS)
    index = stored(whole.mapInArrow(_index(folder), "term long, texts long"), "index-words")

    frequency = index.groupBy("term").agg(F.sum("texts").alias("texts"))
    idf = F.log(1 + (F.lit(count) - F.col("texts") + 0.5) / (F.col("texts") + 0.5))
    asked = texts.where("asks").select(F.monotonically_increasing_id().alias("query_row"), F.col("doc_id").alias("query_id"), "text")
    asked = asked.mapInArrow(_query_words, "query_row long, query_id long, term long")
    queries = asked.join(frequency, "term").select("query_row", "query_id", "term", idf.alias("weight"))
    search = _search(folder, k, max(words / max(count, 1), 1e-9))
    return queries.repartition(1 + asking // BLOCK_QUERIES, "query_row").mapInArrow(search, "query_id long, rank int, doc_id long, score double")
