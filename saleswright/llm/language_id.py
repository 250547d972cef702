"""Language identification with n-gram filters that hold all languages."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleswright.llm.characters import grams, letters, per_text
from saleswright.llm.samples import sample_by_label
from saleswright.llm.words import slices

SIZE = 3
SLOTS = 1 << 18
PROBES = 2
DOCS_PER_LANGUAGE = 2_000
GRAMS_PER_LANGUAGE = 20_000
#: An n-gram belongs to a language if it is at least this common there,
#: compared with the language where it is most common.
LEAST_SHARE = 0.5
UNKNOWN = "und"


def _probes(hashes: np.ndarray) -> list[np.ndarray]:
    return [((hashes >> np.uint64(24 * k)) & np.uint64(SLOTS - 1)).astype(np.int64) for k in range(PROBES)]


@dataclass
class LanguageFilters:
    """Bloom filters of all languages side by side.

    ``slices[w, s]`` has bit ``b`` set if slot ``s`` of language
    ``64 * w + b`` is, so one look-up answers for 64 languages.
    """

    languages: list[str]
    slices: np.ndarray

    @classmethod
    def build(cls, languages: list[str], members: list[np.ndarray]) -> LanguageFilters:
        filters = cls(languages, np.zeros((len(languages) // 64 + 1, SLOTS), np.uint64))
        for i, hashes in enumerate(members):
            for slots in _probes(hashes):
                filters.slices[i // 64, np.unique(slots)] |= np.uint64(1 << i % 64)
        return filters

    def _bit(self, masks: np.ndarray, language: int) -> np.ndarray:
        return (masks >> np.uint64(language % 64)) & np.uint64(1)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and the share of its n-grams found there,
        corrected for those a filter finds by mistake."""
        codes, bounds = letters(texts)
        first, second = _probes(grams(codes, SIZE))
        spans = per_text(bounds, SIZE)
        ends = np.array([[s.start, s.stop] for s in spans], np.int64).reshape(-1, 2)
        total = np.maximum(1, ends[:, 1] - ends[:, 0])
        found = np.zeros((len(self.languages), len(texts)))
        for word, table in enumerate(self.slices):
            masks = table[first] & table[second]
            for i in range(64 * word, min(64 * word + 64, len(self.languages))):
                hits = np.concatenate([[0], np.cumsum(self._bit(masks, i), dtype=np.int64)])
                mistaken = float(self._bit(table, i).mean()) ** PROBES
                found[i] = ((hits[ends[:, 1]] - hits[ends[:, 0]]) / total - mistaken) / (1 - mistaken)
        has_letter = np.concatenate([[0], np.cumsum(codes != 32)])
        has_letter = has_letter[bounds[1:]] > has_letter[bounds[:-1]]
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best, score = found.argmax(axis=0), np.clip(found.max(axis=0), 0, 1)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, has_letter)], np.where(has_letter, score, 0.0)


def _count_grams(batches):
    for batch in batches:
        for part in slices(batch):
            codes, bounds = letters(part.column("text").to_pylist())
            runs, spans = grams(codes, SIZE), per_text(bounds, SIZE)
            by_language: dict[str, list[np.ndarray]] = {}
            for language, span in zip(part.column("lang").to_pylist(), spans):
                by_language.setdefault(language, []).append(runs[span])
            for language, found in by_language.items():
                gram, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(gram), pa.string()), pa.array(gram.view(np.int64)), pa.array(n.astype(np.int64))],
                    names=["lang", "gram", "n"],
                )


def learn_languages(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageFilters:
    """Learn the languages of ``labelled`` (``doc_id``, ``text``, ``lang``).

    Fits on about ``docs_per_language`` texts of each language and keeps its
    ``GRAMS_PER_LANGUAGE`` most common n-grams at most, which bounds the
    model. Rows without text or language teach nothing.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    counts = sample_by_label(rows, "lang", "doc_id", docs_per_language).select("text", "lang")
    counts = counts.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    languages: dict[str, dict[int, float]] = {}
    totals = {r.lang: r.total for r in counts.groupBy("lang").agg(F.sum("n").alias("total")).collect()}
    for language, total in sorted(totals.items()):
        common = counts.where(F.col("lang") == language).orderBy(F.desc("n"), "gram").limit(GRAMS_PER_LANGUAGE)
        languages[language] = {r.gram: r.n / total for r in common.collect()}
    most: dict[int, float] = {}
    for shares in languages.values():
        for gram, share in shares.items():
            most[gram] = max(most.get(gram, 0.0), share)
    own = [[g for g, share in shares.items() if share >= LEAST_SHARE * most[g]] for shares in languages.values()]
    return LanguageFilters.build(list(languages), [np.array(g, np.int64).view(np.uint64) for g in own])


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``.

    Only ``text`` is looked at. Null texts and texts without a letter are
    ``und`` with score 0. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def identify(batches):
        for batch in batches:
            for part in slices(batch):
                languages, scores = shared.value.predict(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(languages), pa.array(scores)], names=[*kept, "lang_pred", "score"])

    rows = docs.select(kept)
    schema = rows.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return rows.mapInArrow(identify, schema)
