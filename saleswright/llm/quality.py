"""Expected quality grades from ordinal regression on hashed text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from saleswright.llm.characters import code_points, grams, per_text
from saleswright.llm.ordinal import OrdinalModel, fit_ordinal
from saleswright.llm.samples import sampled_texts
from saleswright.llm.words import slices

SIZE = 3
SLOTS = 1 << 15
DOCS_PER_GRADE = 3_000
PENALTY = 1e-5
#: Shares of a text's n-grams are small; this brings them near one.
_UNIT = 30.0


def _slots(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of all n-grams, and where each text's begin and end."""
    codes, bounds = code_points(texts)
    spans = per_text(bounds, SIZE)
    found = (grams(codes, SIZE) & np.uint64(SLOTS - 1)).astype(np.int32)
    return found, np.array([s.start for s in spans], np.int64), np.array([s.stop for s in spans], np.int64)


def _features(batches):
    for batch in batches:
        for part in slices(batch):
            found, starts, ends = _slots(part.column("text").to_pylist())
            counted = [np.unique(found[a:b], return_counts=True) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("grade"),
                    part.column("stands_for"),
                    pa.array([slot.astype(np.int32).tobytes() for slot, _ in counted], pa.binary()),
                    pa.array([(_UNIT * n / max(1, n.sum())).astype(np.float32).tobytes() for _, n in counted], pa.binary()),
                ],
                names=["grade", "stands_for", "slots", "shares"],
            )


def learn_quality(docs: DataFrame, grades: DataFrame, docs_per_grade: int = DOCS_PER_GRADE) -> OrdinalModel:
    """Learn from the texts of ``docs`` with ``grades`` (``doc_id``, ``grade`` 0, 1, 2, ...).

    All grades share one weight per hashed n-gram and differ in their ordered
    thresholds. Fits on about ``docs_per_grade`` texts of each grade, weighed by
    the grades' true shares.
    Rows without a grade teach nothing.
    """
    sample = sampled_texts(docs, grades, "grade", docs_per_grade)
    texts = sample.mapInArrow(_features, "grade int, stands_for double, slots binary, shares binary").orderBy("grade", "slots", "shares").toPandas()
    slots = [np.frombuffer(s, np.int32) for s in texts["slots"]]
    shares = [np.frombuffer(s, np.float32) for s in texts["shares"]]
    return fit_ordinal(
        np.repeat(np.arange(len(slots)), [len(s) for s in slots]),
        np.concatenate([*slots, np.zeros(0, np.int32)]).astype(np.int64),
        np.concatenate([*shares, np.zeros(0, np.float32)]),
        texts["grade"].to_numpy(np.int64),
        SLOTS,
        PENALTY,
        stands_for=texts["stands_for"].to_numpy(float),
    )


def grade_quality(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Grade every whole text of ``docs``.

    Returns ``doc_id``, ``expected_grade`` (0 to the highest grade) and
    ``tails``: the probabilities of grade 1 or more, 2 or more, and so on. Only
    ``text`` is looked at; null and empty texts have no n-grams and grade 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches):
        for batch in batches:
            for part in slices(batch):
                found, starts, ends = _slots(part.column("text").to_pylist())
                sums = np.concatenate([[0.0], np.cumsum(shared.value.weights[found], dtype=float)])
                tails = shared.value.tails(_UNIT * (sums[ends] - sums[starts]) / np.maximum(1, ends - starts))
                tails[ends == starts] = 0
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(tails.sum(axis=1)), pa.array(tails.tolist(), pa.list_(pa.float64()))],
                    names=["doc_id", "expected_grade", "tails"],
                )

    return docs.select("doc_id", "text").mapInArrow(grade, "doc_id long, expected_grade double, tails array<double>")
