"""Toxicity scores from character n-grams, weighed by naive Bayes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleswright.llm.characters import grams, letters, per_text
from saleswright.llm.ordinal import OrdinalModel, fit_ordinal
from saleswright.llm.samples import sampled_texts
from saleswright.llm.words import slices

SIZES = (4, 5)
SLOTS = 1 << 19
DOCS_PER_LABEL = 4_000
FEATURES = 20_000
#: Texts of either label in which an n-gram must occur to count.
LEAST_TEXTS = 4
PENALTY = 1e-3


def _slots_in(texts: list[str | None], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram slots of each text: text numbers and slots."""
    codes, bounds = letters(texts)
    owners, slots = [], []
    for size in SIZES:
        found = (grams(codes, size) & np.uint64(SLOTS - 1)).astype(np.int64)
        ok = np.ones(len(found), bool) if wanted is None else wanted[found]
        inside = np.zeros(len(found), bool)
        for span in per_text(bounds, size):
            inside[span] = True
        at = np.flatnonzero(ok & inside)
        owners.append(np.searchsorted(bounds, at, "right") - 1)
        slots.append(found[at])
    pairs = np.unique(np.concatenate(owners) * SLOTS + np.concatenate(slots))
    return pairs // SLOTS, pairs % SLOTS


@dataclass
class ToxicityModel:
    """A weight per n-gram slot and the threshold of the linear model."""

    weights: np.ndarray
    threshold: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is toxic."""
        owners, slots = _slots_in(texts, self.weights != 0)
        sums = np.bincount(owners, self.weights[slots], minlength=len(texts))
        return OrdinalModel(self.weights, np.array([self.threshold])).tails(sums)[:, 0]


def _count_texts(batches):
    counts = np.zeros((2, SLOTS), np.int32)
    for batch in batches:
        for part in slices(batch):
            owners, slots = _slots_in(part.column("text").to_pylist())
            toxic = part.column("label").to_numpy(zero_copy_only=False).astype(bool)
            for label in (0, 1):
                counts[label] += np.bincount(slots[toxic[owners] == bool(label)], minlength=SLOTS).astype(np.int32)
    seen = np.flatnonzero(counts.sum(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0, seen].astype(np.int64)), pa.array(counts[1, seen].astype(np.int64))], names=["slot", "clean", "toxic"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, docs_per_label: int = DOCS_PER_LABEL, features: int = FEATURES) -> ToxicityModel:
    """Learn from the texts of ``docs`` with ``labels`` (``doc_id``, ``label`` 0 or 1).

    Fits on about ``docs_per_label`` texts of either label, weighed by the
    labels' true shares. The ``features`` n-grams that tell most are kept. Each is worth its naive Bayes log-count
    ratio, times a weight from logistic regression. Rows without a label teach
    nothing; without both labels every text scores the labels' mean.
    """
    sample = sampled_texts(docs, labels, "label", docs_per_label)
    counts = sample.mapInArrow(_count_texts, "slot long, clean long, toxic long").groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    clean_texts, toxic_texts = sizes.get(0, 0) + 1.0, sizes.get(1, 0) + 1.0
    ratio = F.log((F.col("toxic") + 1) / toxic_texts) - F.log((F.col("clean") + 1) / clean_texts)
    spread = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    best = counts.where(F.col("clean") + F.col("toxic") >= LEAST_TEXTS).select("slot", ratio.alias("ratio"), F.abs(ratio / spread).alias("tells"))
    best = best.orderBy(F.desc("tells"), "slot").limit(features).toPandas()
    ratios = np.zeros(SLOTS, np.float32)
    ratios[best["slot"].to_numpy()] = best["ratio"].to_numpy()
    shared = sample.sparkSession.sparkContext.broadcast(ratios != 0)

    def chosen(batches):
        for batch in batches:
            for part in slices(batch):
                owners, slots = _slots_in(part.column("text").to_pylist(), shared.value)
                ends = np.searchsorted(owners, np.arange(part.num_rows + 1))
                found = [slots[a:b].astype(np.int32).tobytes() for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([part.column("label"), part.column("stands_for"), pa.array(found, pa.binary())], names=["label", "stands_for", "slots"])

    texts = sample.mapInArrow(chosen, "label int, stands_for double, slots binary").orderBy("label", "slots").toPandas()
    found = [np.frombuffer(s, np.int32) for s in texts["slots"]]
    slots = np.concatenate([*found, np.zeros(0, np.int32)])
    place = np.zeros(SLOTS, np.int32)
    place[slots] = 1
    places = np.flatnonzero(place)
    place[places] = np.arange(len(places))
    model = fit_ordinal(
        np.repeat(np.arange(len(found), dtype=np.int32), [len(f) for f in found]),
        place[slots],
        ratios[slots],
        texts["label"].to_numpy(np.int64),
        len(places),
        PENALTY,
        stands_for=texts["stands_for"].to_numpy(float),
    )
    weights = np.zeros(SLOTS, np.float32)
    weights[places] = model.weights * ratios[places]
    return ToxicityModel(weights, float(model.thresholds[0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``.

    Only ``text`` is looked at; null and empty texts score what the model
    gives a text without n-grams.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for part in slices(batch):
                scores = shared.value.score(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores.astype(float))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
