"""A quality classifier that also weighs what is known of a document's site.

A classifier judges each document by the characters it is made of. Its verdicts are
summed by host and by path of a host. A host's rate of good documents is shrunk
toward the whole corpus's rate, a path's toward its host's: the fewer documents a
site has, the more. How strongly follows from how much sites really differ. A
document's own evidence is then combined with its path's rate without itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm import logistic
from kiln.llm.common import written
from kiln.llm.words import buffers, word_hashes

SAMPLE = 20_000  # labelled documents that training may use
KEEP_FROM = 0.5

# Byte classes: each printable ASCII sign that is no letter, lower case, capitals, digits, white space, the rest.
_CLASSES = np.full(256, 4)
_CLASSES[97:123], _CLASSES[65:91], _CLASSES[48:58], _CLASSES[[9, 10, 11, 12, 13, 32]] = 0, 1, 2, 3
_SIGNS = [x for x in range(33, 127) if not chr(x).isalnum()]
_CLASSES[_SIGNS] = np.arange(5, 5 + len(_SIGNS))
N_FEATURES = 5 + len(_SIGNS) + 3


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text: roots of byte-class shares, word length, repetition and size."""
    out = []
    for first in range(0, len(texts), 500):
        part = texts[first : first + 500]
        data, ends = buffers(part)
        sizes = np.diff(ends)
        classes = 5 + len(_SIGNS)
        rows = np.repeat(np.arange(len(sizes)) * classes, sizes)
        shares = np.bincount(rows + _CLASSES[data], minlength=len(sizes) * classes).reshape(-1, classes) / np.maximum(sizes, 1)[:, None]
        words, _, counts = word_hashes(part)
        stops = np.cumsum(counts)
        distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(stops - counts, stops)])
        more = [np.minimum(sizes / np.maximum(counts, 1) / 10, 5), distinct / np.maximum(counts, 1), np.log1p(counts) / 10]
        out.append(np.column_stack([np.sqrt(shares), *more]))
    return np.concatenate(out) if out else np.zeros((0, N_FEATURES))


def train(examples: DataFrame, text_col: str = "text", label_col: str = "quality", sample: int = SAMPLE) -> np.ndarray:
    """Classifier weights from at most ``sample`` labelled rows, drawn by a hash of the text.

    Only features leave the workers. Without labels of both kinds all weights are zero.
    """
    rows = examples.select(F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label")).where("text IS NOT NULL AND label IN (0, 1)")
    n = rows.count()
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, 1.1 * sample / max(n, 1)))).limit(sample)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x.tobytes() for x in text_features(batch.column(0)).astype("<f4")]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["features", "label"])

    table = drawn.mapInArrow(featurize, "features binary, label double").toArrow()
    y = table.column("label").to_numpy()
    if len(set(y)) < 2:
        return np.zeros(N_FEATURES + 1)
    x = np.frombuffer(b"".join(table.column("features").to_pylist()), "<f4").reshape(len(y), -1)
    return logistic.fit(x, y, ridge=0.02)


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def _strength(sites: DataFrame, mean: Column | float) -> float:
    """Pseudo-documents that the rate above a site is worth (method of moments).

    ``sites`` has ``n`` documents and ``good``, their summed probabilities, per site.
    """
    rate = F.col("good") / F.col("n")
    row = sites.where("n >= 5").agg(
        F.avg((rate - mean) ** 2).alias("spread"), F.avg(mean * (1 - mean) / F.col("n") if isinstance(mean, Column) else F.lit(mean * (1 - mean)) / F.col("n")).alias("noise"), F.avg(mean * (1 - mean) if isinstance(mean, Column) else F.lit(mean * (1 - mean))).alias("single")
    ).first()
    if row.spread is None:
        return 100.0
    real = max(row.spread - row.noise, 1e-6)
    return float(min(max(row.single / real - 1, 5.0), 10_000.0))


def classify(docs: DataFrame, weights: np.ndarray, host: str | Column = "source", path: str | Column = "lang", id_col: str = "doc_id", text_col: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """Judge every document; returns a row per input row.

    Columns: the id column, text_score (the document alone), site_rate (its path's
    shrunk rate without the document), score (both combined) and kept. NULL hosts and
    paths are a site of their own. NULL and empty texts count as texts without evidence:
    they get the site's rate.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_features(batch.column("text"))
            scores = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -12, 12)))
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("id", "host", "path", "filled")), pa.array(scores)], ["id", "host", "path", "filled", "p"])

    named = [F.coalesce((F.col(x) if isinstance(x, str) else x).cast("string"), F.lit("\0")).alias(name) for x, name in ((host, "host"), (path, "path"))]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), *named, (text != "").alias("filled"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    judged = written(rows.mapInArrow(judge, f"id {kind}, host string, path string, filled boolean, p double"), "quality-evidence")

    count, good = F.count(F.when(F.col("filled"), 1)).alias("n"), F.coalesce(F.sum(F.when(F.col("filled"), F.col("p"))), F.lit(0.0)).alias("good")
    paths = judged.groupBy("host", "path").agg(count, good)
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    whole = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    mean = (whole.good + 0.5) / (whole.n + 1) if whole.n else 0.5
    host_strength = _strength(hosts, mean)
    host_rates = hosts.select("host", ((F.col("good") + host_strength * mean) / (F.col("n") + host_strength)).alias("host_rate"))
    nested = paths.join(host_rates, "host")
    path_strength = _strength(nested, F.col("host_rate"))

    # the rate of the path without the document itself, so that no evidence counts twice
    own = F.when(F.col("filled"), F.col("p")).otherwise(0.0)
    site = (F.col("good") - own + path_strength * F.col("host_rate")) / (F.col("n") - F.col("filled").cast("int") + path_strength)
    scored = judged.join(nested, ["host", "path"]).withColumn("site_rate", site)
    evidence = F.when(F.col("filled"), _logit(F.col("p")) - float(np.log(mean / (1 - mean)))).otherwise(0.0)
    score = 1 / (1 + F.exp(-(evidence + _logit(F.col("site_rate")))))
    return scored.select(F.col("id").alias(id_col), F.col("p").alias("text_score"), "site_rate", score.alias("score"), (score >= keep_from).alias("kept"))
