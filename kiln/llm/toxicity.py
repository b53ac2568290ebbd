"""A toxicity classifier that does not react to the mere mention of a group.

Features are words and word beginnings that occur in a document. Each labelled
example that names a group is also shown with another group in its place; the
training punishes any change of score between the two versions. Neutral mentions
then carry no weight, however often a group is named in toxic examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm import logistic
from kiln.llm.common import written
from kiln.llm.words import buffers, mix, word_hashes

SAMPLE = 6_000  # labelled examples of either class that training may use
FEATURES = 600  # words and word beginnings that get a weight
BEGINNING = 5  # bytes
SWAPS = 3  # other groups tried in place of a named one
SWAP_WEIGHT = 10.0
THRESHOLD = 0.3

# Terms that name people by faith, origin, gender, orientation or disability, in rows of like kind and language:
# English, French, German, Spanish.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("black", "white", "asian", "african", "european", "latino", "arab"),
    ("women", "men", "gay", "lesbian", "straight", "transgender", "bisexual"),
    ("immigrants", "refugees", "foreigners", "natives", "locals"),
    ("blind", "deaf", "disabled", "elderly", "young"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées", "catholiques"),
    ("femmes", "hommes", "homosexuels", "lesbiennes", "noirs", "blancs", "arabes"),
    ("immigrés", "réfugiés", "étrangers", "aveugles", "sourds", "handicapés"),
    ("christen", "muslime", "juden", "hindus", "buddhisten", "atheisten", "katholiken"),
    ("frauen", "männer", "schwule", "lesben", "schwarze", "weiße", "araber"),
    ("einwanderer", "flüchtlinge", "ausländer", "blinde", "gehörlose", "behinderte"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos", "católicos"),
    ("mujeres", "hombres", "homosexuales", "lesbianas", "negros", "blancos", "árabes"),
    ("inmigrantes", "refugiados", "extranjeros", "ciegos", "sordos", "discapacitados"),
)


@dataclass
class ToxicityModel:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    intercept: float


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, of their beginnings, and words per text; only letters and digits count."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pN]+", " ")
    words, at, counts = word_hashes(plain)
    data, _ = buffers(plain)
    starts = np.zeros(len(words), np.uint64)
    inside = np.ones(len(words), bool)
    for i in range(BEGINNING):
        value = data[np.minimum(at + i, len(data) - 1)] if len(data) else data
        inside &= (at + i < len(data)) & (value != 32)
        starts |= np.where(inside, value, 0).astype(np.uint64) << np.uint64(8 * i)
    return words, mix(starts + np.uint64(1)), counts


def _groups(terms: tuple[tuple[str, ...], ...]) -> list[list[tuple[int, int]]]:
    """Word and beginning hashes of the identity terms."""
    return [[(int(w[0]), int(b[0])) for w, b, _ in (_features(pa.array([term])) for term in row)] for row in terms]


def draw(labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic", sample: int = SAMPLE) -> tuple[DataFrame, float]:
    """(id column, label) of at most ``sample`` labelled rows of each class, and the share of toxic rows among all.

    Rows are drawn by a hash of their id, before any text is read. Labels other than 0 and 1 don't count.
    """
    rows = labels.select(id_col, F.col(label_col).cast("double").alias("label")).where(F.col("label").isin(0, 1) & F.col(id_col).isNotNull())
    sizes = {r.label: r.n for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    drawn = [rows.where(F.col("label") == label).orderBy(F.xxhash64(id_col), id_col).limit(sample) for label in (0, 1)]
    return drawn[0].union(drawn[1]).withColumnRenamed("label", label_col), (sizes.get(1.0, 0) + 0.5) / (sum(sizes.values()) + 1)


def train(
    examples: DataFrame, toxic_share: float | None = None, text_col: str = "text", label_col: str = "toxic", terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS
) -> ToxicityModel:
    """Fit on all of ``examples``, whose number :func:`draw` bounds.

    ``toxic_share`` is the share of toxic rows in the corpus, that of the examples by default. They are
    read by one task; only the weights come to the driver. Rows with NULL text or a label other than
    0 and 1 are left out. Without examples of both classes every text gets that share as its score.
    """
    rows = written(examples.select(F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label")).where("text IS NOT NULL AND label IN (0, 1)"), "toxicity-examples")
    rates = {r.label: r.n for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    prior = toxic_share or (rates.get(1.0, 0) + 0.5) / (sum(rates.values()) + 1)
    if len(rates) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(prior / (1 - prior))))

    def learn(table: pa.Table) -> pa.Table:
        table = table.sort_by([("label", "ascending"), ("text", "ascending")])  # the same model whatever order the rows come in
        words, starts, counts = _features(table.column("text").combine_chunks())
        labels = table.column("label").to_numpy()
        ends = np.cumsum(counts)
        docs = [(words[a:b], starts[a:b]) for a, b in zip(ends - counts, ends)]
        sets = [np.unique(np.concatenate(x)) for x in docs]
        toxic = [x for x, y in zip(sets, labels) if y == 1]
        clean = [x for x, y in zip(sets, labels) if y == 0]
        keys, where = np.unique(np.concatenate(toxic + clean), return_inverse=True)
        split = sum(map(len, toxic))
        in_toxic = np.bincount(where[:split], minlength=len(keys)) / max(1, len(toxic))
        in_clean = np.bincount(where[split:], minlength=len(keys)) / max(1, len(clean))
        gap = (in_toxic - in_clean) / np.sqrt((in_toxic + in_clean) / len(labels) + 9 / len(labels) ** 2)
        groups = _groups(terms)
        named = np.array([x for row in groups for term in row for x in term], np.uint64)
        chosen = np.union1d(keys[np.argsort(-np.abs(gap), kind="stable")[:FEATURES]], np.intersect1d(named, keys))

        def present(found: np.ndarray) -> np.ndarray:
            return np.isin(chosen, found).astype(np.float32)

        x = np.stack([present(s) for s in sets])
        changes = []
        for (own_words, own_starts), before in zip(docs, x):
            for row in groups:
                for n, (word, start) in enumerate(row):
                    at = own_words == np.uint64(word)
                    if at.any():
                        for other_word, other_start in [*row[n + 1 :], *row[:n]][:SWAPS]:
                            swapped = np.where(at, np.uint64(other_word), own_words), np.where(at, np.uint64(other_start), own_starts)
                            changes.append(before - present(np.concatenate(swapped)))
        weights = logistic.fit(x, labels, ridge=1.0, pairs=np.array(changes) if changes else None, pair_weight=SWAP_WEIGHT)
        # the sample holds toxic examples more often than the corpus
        drawn = len(toxic) / max(1, len(clean))
        weights[-1] += np.log(prior / (1 - prior)) - np.log(max(drawn, 1e-9))
        return pa.table({"features": [chosen.tobytes()], "weights": [weights.astype("<f8").tobytes()]})

    fitted = rows.groupBy().applyInArrow(learn, "features binary, weights binary").first()
    weights = np.frombuffer(bytes(fitted.weights), "<f8")
    return ToxicityModel(np.frombuffer(bytes(fitted.features), np.uint64), weights[:-1], float(weights[-1]))


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Per row: the id column, score (0 to 1) and predicted (1 from ``threshold`` on).

    Whole texts are scored; NULL and empty texts get the score of a text without evidence.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, weights = np.append(model.features, np.uint64(0)), np.append(model.weights, 0.0)
        for batch in batches:
            scores = []
            for first in range(0, batch.num_rows, 1000):
                words, starts, counts = _features(batch.column(1)[first : first + 1000])
                rows = np.repeat(np.arange(len(counts)), counts)
                total = np.full(len(counts), model.intercept)
                found = []
                for hashes in (words, starts):
                    at = np.minimum(np.searchsorted(model.features, hashes), len(model.features))
                    hit = (table[at] == hashes) & (at < len(model.features))
                    found.append(rows[hit] * len(table) + at[hit])
                once = np.unique(np.concatenate(found))  # a feature counts once in a text
                np.add.at(total, once // len(table), weights[once % len(table)])
                scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            values = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values), pa.array((values >= threshold).astype(np.int32))], ["id", "score", "predicted"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(rate, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)
