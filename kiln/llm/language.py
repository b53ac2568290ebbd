"""Language identification with bit-sliced Bloom filters of character n-grams.

Training counts the n-grams of each language and keeps those that make up a
stated share of it, so a language's set has a fixed largest size. All sets lie in
one table with a 64-bit word for every 64 languages in each slot, a bit for each language. The AND of
an n-gram's words gives all languages that contain it. For a text, the set bits are
counted by language, freed of the expected false positives and compared with what
the language's own texts reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.common import written
from kiln.llm.words import buffers, mix

GRAM = 4  # bytes
LEAST_SHARE = 2e-5  # of a language's n-grams; at most 50,000 n-grams pass
SLOT_BITS = 20
HASHES = 2
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # 2^SLOT_BITS rows of words, one bit per language
    false_rate: np.ndarray  # chance that a foreign n-gram passes, by language
    reach: np.ndarray  # share of a language's own n-grams that are in its set


def _letters(texts: pa.Array) -> pa.Array:
    """Texts in lower case with a blank for each run of anything but letters."""
    return pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\PL+", " ")


def _grams(texts: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, n-grams, n-grams per text) for slices of about ``most`` bytes."""
    data, ends = buffers(_letters(texts))
    first = 0
    while first < len(ends) - 1:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        part = data[ends[first] : ends[last]].astype(np.uint32)
        grams = np.zeros(max(0, len(part) - GRAM + 1), np.uint32)
        for i in range(GRAM):
            grams |= part[i : i + len(grams)] << np.uint32(8 * i)
        own = np.maximum(np.diff(ends[first : last + 1]) - GRAM + 1, 0)
        stops = ends[first + 1 : last + 1] - ends[first]
        keep = np.ones(len(grams), bool)
        for i in range(1, GRAM):  # no n-gram spans two texts
            at = stops - i
            keep[at[(at >= 0) & (at < len(grams))]] = False
        yield first, grams[keep], own
        first = last


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    hashed = mix(grams.astype(np.uint64))
    mask = np.uint64((1 << SLOT_BITS) - 1)
    return [((hashed >> np.uint64(SLOT_BITS * i)) & mask).astype(np.int64) for i in range(HASHES)]


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn the n-grams of each language from all labelled rows.

    Rows without text or language teach nothing. The driver gets only the kept
    n-grams, whose number the least share bounds.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(1)
            for lang in pc.unique(langs).to_pylist():
                parts = [np.unique(g, return_counts=True) for _, g, _ in _grams(batch.column(0).filter(pc.equal(langs, lang)), 1 << 22)]
                if parts:
                    grams, where = np.unique(np.concatenate([x[0] for x in parts]), return_inverse=True)
                    counts = np.bincount(where, np.concatenate([x[1] for x in parts]), len(grams)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])

    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = written(counts, "language-ngrams")
    totals = {r.lang: r.total for r in counts.groupBy("lang").agg(F.sum("n").alias("total")).collect()}
    languages = sorted(totals)
    table, reach = np.zeros((1 << SLOT_BITS, len(languages) // 64 + 1), np.uint64), np.ones(max(1, len(languages)))
    for n, lang in enumerate(languages):
        kept = counts.where((F.col("lang") == lang) & (F.col("n") >= LEAST_SHARE * totals[lang])).select("gram", "n").toArrow()
        reach[n] = max(pc.sum(kept.column("n")).as_py() or 0, 1) / totals[lang]
        for slots in _slots(kept.column("gram").to_numpy()):
            table[slots, n // 64] |= np.uint64(1 << n % 64)
    filled = np.array([np.count_nonzero(table[:, n // 64] & np.uint64(1 << n % 64)) / len(table) for n in range(len(reach))])
    return LanguageModel(languages, table, filled**HASHES, reach)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id column, lang_pred and score (the language's part of all evidence, 0 to 1).

    A text that is NULL or has no letter gets ``und`` and score 0, as does every text
    when no language was learned. Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 8 MB for every 64 languages, whatever the corpus

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            best = np.full(batch.num_rows, -1)
            score = np.zeros(batch.num_rows)
            for first, grams, own in _grams(batch.column(1)):
                words = np.bitwise_and.reduce([model.table[x] for x in _slots(grams)]) if len(grams) else np.zeros((0, model.table.shape[1]), np.uint64)
                ends = np.cumsum(own)
                found = np.zeros((len(own), len(model.reach)))
                for n in range(len(model.languages)):
                    hits = np.concatenate([[0], np.cumsum((words[:, n // 64] >> np.uint64(n % 64)) & np.uint64(1), dtype=np.int64)])
                    right = (hits[ends] - hits[ends - own] - own * model.false_rate[n]) / (1 - model.false_rate[n])
                    found[:, n] = np.maximum(right, 0) / model.reach[n]
                # what all languages share says nothing; the rest is each one's evidence
                evidence = found - found.min(axis=1, keepdims=True) * (found.shape[1] > 1) + 1e-9
                best[first : first + len(own)] = found.argmax(axis=1)
                score[first : first + len(own)] = evidence.max(axis=1) / evidence.sum(axis=1)
            known = np.array(pc.match_substring_regex(pc.fill_null(batch.column(1), ""), r"\pL")) & bool(model.languages)
            langs = [model.languages[n] if ok else UNKNOWN for n, ok in zip(best.tolist(), known.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(np.where(known, score, 0.0))], ["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
