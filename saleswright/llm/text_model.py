"""Text probabilities from a Kneser-Ney model of word pairs.

Spark counts words and pairs of neighbouring words. The counts are stored as
sorted arrays of hashes, cut into shards by hash, in the shared work folder.
Tasks that score texts map the arrays into memory and look words up by
bisection, so that no task holds or copies the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleswright.llm.storage import make_folder, mapped_array, new_files
from saleswright.llm.words import mixed, slices, word_hashes
from saleswright.session import new_work_dir

#: Ends every text. As the word before a text's first word it also begins one.
END = np.uint64(0x5E2D_58D8_B3BC_E8A7)
#: Words are numbered in 32 bits, so that a pair fits into 64.
MOST_WORDS = 1 << 32
#: Tokens that a task counts at a time.
BLOCK = 1 << 22
#: Discounts of counts 1, 2 and 3 or more where the corpus can't tell them.
USUAL_DISCOUNTS = (0.5, 1.0, 1.5)
_SHARED = "shard int, key long, n long"


def _unmixed(x: np.ndarray) -> np.ndarray:
    """The integers that :func:`~saleswright.llm.words.mixed` scrambled."""
    x = x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))
    x = x * np.uint64(pow(0x94D049BB133111EB, -1, 2**64))
    x = x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x = x * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 2**64))
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def _tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts, each text closed by ``END``, and where texts begin."""
    hashes, bounds = word_hashes(part.column("text"))
    return np.insert(hashes, bounds[1:], END), bounds[:-1] + np.arange(part.num_rows)


def _sortable(hashes: np.ndarray) -> np.ndarray:
    """Hashes as signed integers, the order in which Spark sorts them."""
    return hashes.view(np.int64)


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each key; shards follow the order of the keys."""
    return (((keys >> 32) + (1 << 31)) * shards >> 32).astype(np.int32)


def _counted(blocks: Iterator[np.ndarray], shards: int) -> Iterator[pa.RecordBatch]:
    """Count equal keys within about ``BLOCK`` of them at a time."""
    waiting: list[np.ndarray] = []

    def counts():
        keys, n = np.unique(np.concatenate(waiting), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(_shard(keys, shards)), pa.array(keys), pa.array(n)], names=["shard", "key", "n"])

    for block in blocks:
        waiting.append(block)
        if sum(map(len, waiting)) >= BLOCK:
            yield counts()
            waiting.clear()
    if waiting:
        yield counts()


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and each key's place among them."""
    found = np.unique(keys)
    return found, np.searchsorted(found, keys)


def _find(shards: list[np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each of the sorted ``keys`` and its place there, or -1."""
    inside = _shard(keys, len(shards))
    places = np.full(len(keys), -1, np.int64)
    for shard, at in _runs(inside):
        known, wanted = shards[shard], keys[at]
        if len(known):
            place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            places[at] = np.where(known[place] == wanted, place, -1)
    return inside, places


def _runs(shards: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each shard in a sorted list of them, and where it lies."""
    found, starts = np.unique(shards, return_index=True)
    return zip(found.tolist(), map(slice, starts.tolist(), [*starts[1:].tolist(), len(shards)]))


def _values(columns: list[np.ndarray], shards: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The values at places that :func:`_find` gave; 0 for missing keys."""
    values = np.zeros(len(places))
    for shard, at in _runs(shards):
        if len(columns[shard]):
            values[at] = np.where(places[at] < 0, 0, columns[shard][places[at]])
    return values


@dataclass(frozen=True)
class Vocabulary:
    """All training words in ``shards`` sorted files.

    A word's number is its place in the order of all hashes; ``first`` has the
    number of each shard's first word.
    """

    folder: str
    first: tuple[int, ...]
    tokens: int

    @property
    def shards(self) -> int:
        return len(self.first) - 1

    @property
    def words(self) -> int:
        return self.first[-1]

    def column(self, name: str, kind: str) -> list[np.ndarray]:
        return _columns(self.folder, name, kind, self.shards)

    def numbers(self, tokens: np.ndarray) -> np.ndarray:
        """Each token's number, or -1 for a word that training didn't see."""
        distinct, at = _distinct(_sortable(tokens))
        shard, place = _find(self.column("word", "<i8"), distinct)
        return np.where(place < 0, -1, np.array(self.first)[shard] + place)[at]


@lru_cache(maxsize=16)
def _columns(folder: str, name: str, kind: str, shards: int) -> list[np.ndarray]:
    return [mapped_array(f"{folder}/{name}-{shard}", kind) for shard in range(shards)]


def _written(batches, folder: str, columns: dict[str, tuple[str, str]]):
    """Write a task's rows, which are one shard in order, as a file per column.

    ``columns`` has each file's name, its source column and its kind of number.
    Yields the batches once they are written.
    """
    first = next((b for b in batches if b.num_rows), None)
    if first is None:
        return
    shard = first.column("shard")[0].as_py()
    with new_files([f"{folder}/{name}-{shard}" for name in columns], TaskContext.get().taskAttemptId()) as files:
        batch = first
        while batch is not None:
            for file, (source, kind) in zip(files, columns.values()):
                file.write(batch.column(source).to_numpy(zero_copy_only=False).astype(kind).tobytes())
            yield batch
            batch = next(batches, None)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BLOCK / 4``."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= BLOCK // 4:
            yield pa.concat_batches(waiting)
            waiting.clear()
    if waiting:
        yield pa.concat_batches(waiting)


def _in_shards(counts: DataFrame, shards: int, sums: list[str]) -> DataFrame:
    """Add up the rows of each key; a task gets one whole shard in order."""
    dealt = counts.repartitionById(shards, F.col("shard"))
    return dealt.groupBy("shard", "key").agg(*[F.sum(c).alias(c) for c in sums]).sortWithinPartitions("key")


def _count_words(texts: DataFrame, folder: str, shards: int) -> Vocabulary:
    def count(batches):
        parts = (part for batch in batches for part in slices(batch))
        return _counted((_sortable(_tokens(part)[0]) for part in parts), shards)

    def write(batches):
        for batch in _written(batches, folder, {"word": ("key", "<i8"), "count": ("n", "<i8")}):
            n = batch.column("n").to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column("shard")[:1], pa.array([len(n)]), pa.array([int(n.sum())])], names=["shard", "key", "n"])

    counts = _in_shards(texts.mapInArrow(count, _SHARED), shards, ["n"])
    sizes = {r.shard: r for r in counts.mapInArrow(write, _SHARED).groupBy("shard").agg(F.sum("key").alias("words"), F.sum("n").alias("n")).collect()}
    first = np.cumsum([0] + [sizes[s].words if s in sizes else 0 for s in range(shards)])
    if first[-1] > MOST_WORDS:
        raise ValueError(f"{first[-1]} different words; at most {MOST_WORDS} can be numbered")
    return Vocabulary(folder, tuple(first.tolist()), sum(r.n for r in sizes.values()))


_FOLLOWERS = ["once", "twice", "thrice", "four_times", "more", "leads"]


def _tally(n: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per distinct word, how many of its counts are 1, 2, 3, 4 and more."""
    distinct, at = np.unique(words, return_inverse=True)
    level = np.minimum(n, 5).astype(np.int64) - 1
    return distinct, np.bincount(at * 5 + level, minlength=5 * len(distinct)).reshape(-1, 5)


def _count_pairs(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Store all pairs and, per word, what the model asks about its neighbours.

    Returns how many pairs occur 1, 2, 3, 4 times, how many words follow 1, 2,
    3, 4 different words, and the number of different pairs.
    """
    folder, shards = vocabulary.folder, vocabulary.shards
    schema = "shard int, key long, " + ", ".join(f"{c} long" for c in _FOLLOWERS)

    def count(batches):
        for_each = (vocabulary.numbers(_tokens(part)[0]).astype(np.uint64) for batch in batches for part in slices(batch))
        end = vocabulary.numbers(np.array([END])).astype(np.uint64)
        pairs = (_sortable(mixed(np.concatenate([end, n[:-1]]) << np.uint64(32) | n)) for n in for_each)
        return _counted(pairs, shards)

    def write(batches):
        for batch in _joined(_written(batches, folder, {"pair": ("key", "<i8"), "times": ("n", "<f4")})):
            pair = _unmixed(batch.column("key").to_numpy().view(np.uint64))
            before, levels = _tally(batch.column("n").to_numpy(), (pair >> np.uint64(32)).astype(np.int64))
            after, leads = np.unique((pair & np.uint64(MOST_WORDS - 1)).astype(np.int64), return_counts=True)
            rows = np.zeros((len(before) + len(after), 6), np.int64)
            rows[: len(before), :5], rows[len(before) :, 5] = levels, leads
            words = np.concatenate([before, after])
            shard = (np.searchsorted(np.array(vocabulary.first), words, "right") - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(words), *map(pa.array, rows.T)], names=["shard", "key", *_FOLLOWERS])

    def write_neighbours(batches):
        for batch in _written(batches, folder, {"once": ("once", "<u4"), "twice": ("twice", "<u4"), "often": ("often", "<u4"), "leads": ("leads", "<u4")}):
            pairs = [int(batch.column(c).to_numpy().sum()) for c in _FOLLOWERS[:4]]
            leads = batch.column("leads").to_numpy()
            words = np.bincount(np.minimum(leads, 5), minlength=6)[1:5]
            yield pa.RecordBatch.from_arrays([pa.array([int(n)]) for n in [*pairs, *words, leads.sum()]], names=totals)

    pairs = _in_shards(texts.mapInArrow(count, _SHARED), shards, ["n"]).mapInArrow(write, schema)
    neighbours = _in_shards(pairs, shards, _FOLLOWERS).withColumn("often", F.expr("thrice + four_times + more"))
    totals = [*[f"{kind}{n}" for kind in ("pairs", "words") for n in range(1, 5)], "pairs"]
    found = neighbours.mapInArrow(write_neighbours, ", ".join(f"{c} long" for c in totals)).agg(*[F.sum(c) for c in totals]).first()
    return np.array(found, float)


def discounts(n: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts of counts 0, 1, 2 and 3 or more.

    ``n`` has how many counts are 1, 2, 3 and 4. A discount that these leave
    undefined or outside its range takes its usual value.
    """
    found = [0.0]
    for k, usual in enumerate(USUAL_DISCOUNTS, 1):
        value = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[k] / n[k - 1] if n[0] and n[k - 1] else usual
        found.append(value if 0 < value < k else usual)
    return np.array(found)


@dataclass(frozen=True)
class TextModel:
    """Interpolated modified Kneser-Ney probabilities of words after words."""

    vocabulary: Vocabulary
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    #: Different pairs, and the probability mass that all words lend to unseen ones.
    pairs: int
    lent: float

    def score(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often training saw each token, and its log10 probability after
        the one before it. ``tokens`` are whole texts, each closed by ``END``."""
        words, column = self.vocabulary, self.vocabulary.column
        distinct, at = _distinct(_sortable(np.append(tokens, END)))
        shard, place = _find(column("word", "<i8"), distinct)
        known = place >= 0
        seen = _values(column("count", "<i8"), shard, place)
        once, twice, often, leads = (_values(column(c, "<u4"), shard, place) for c in ("once", "twice", "often", "leads"))
        less = self.word_discounts[np.minimum(leads, 3).astype(int)]
        alone = (leads - less + self.lent / (words.words + 1)) / self.pairs if self.pairs else np.ones(len(distinct))
        number = np.where(known, np.array(words.first)[shard] + place, 0).astype(np.uint64)
        word, before = at[:-1], np.concatenate([at[-1:], at[:-2]])
        pairs, pair_at = _distinct(_sortable(mixed(number[before] << np.uint64(32) | number[word])))
        times = _values(column("times", "<f4"), *_find(column("pair", "<i8"), pairs))[pair_at]
        times[~(known[before] & known[word])] = 0
        spare = self.pair_discounts[1] * once + self.pair_discounts[2] * twice + self.pair_discounts[3] * often
        kept = times - self.pair_discounts[np.minimum(times, 3).astype(int)]
        after = (kept + spare[before] * alone[word]) / np.maximum(1, seen[before])
        return seen[word], np.log10(np.where(known[before], after, alone[word]))


def learn_texts(docs: DataFrame, shards: int | None = None) -> TextModel:
    """Learn from the whole ``text`` of every row of ``docs``.

    Words are runs of characters other than ASCII white space, with A to Z in
    lower case; every text ends with a token of its own. Null counts as empty.
    ``shards`` are the files the counts are cut into, by default as many as
    ``spark.sql.shuffle.partitions``. No count is dropped. Without rows, every
    token is certain.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "text-model")
    make_folder(folder)
    vocabulary = _count_words(docs.select("text"), folder, shards or int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = _count_pairs(docs.select("text"), vocabulary) if vocabulary.words else np.zeros(9)
    less = discounts(found[4:8])
    lent = float(less[1] * found[4] + less[2] * found[5] + less[3] * (vocabulary.words - found[4] - found[5]))
    return TextModel(vocabulary, discounts(found[:4]), less, int(found[8]), lent)


def score_texts(docs: DataFrame, model: TextModel) -> DataFrame:
    """Score the whole ``text`` of every row of ``docs``.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those
    that training saw), ``base_score`` (the log10 probability by word counts
    alone, with half a count added to each word) and ``score`` (by the model).
    Only ``text`` is looked at; a null or empty text is its end alone.
    Perplexity is ``10 ** (-score / n_tokens)``.
    """
    tokens, words = model.vocabulary.tokens, model.vocabulary.words

    def score(batches):
        for batch in batches:
            for part in slices(batch):
                found, starts = _tokens(part)
                seen, chance = model.score(found)
                base = np.log10((seen + 0.5) / (tokens + 0.5 * (words + 1)))
                sums = [np.add.reduceat(x, starts) for x in (np.ones(len(found), np.int64), (seen > 0).astype(np.int64), base, chance)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, sums)], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
