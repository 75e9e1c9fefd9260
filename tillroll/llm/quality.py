"""A text quality classifier on document statistics: random Fourier features, ridge scores, isotonic calibration."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import portions
from tillroll.session import shared_work_dir

_SETS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", ".,;:", "!?", "|", "#$%&*", "\"'()[]{}<>/\\=+-_@^~`"]
_BYTE_SETS = np.array([[chr(b) in chars for chars in _SETS] for b in range(256)], float)
N_STATISTICS = len(_SETS) + 11


def text_statistics(text: str | None) -> list[float]:
    """How a text is written, whatever its language: shares of kinds of characters, lengths and repetition.

    Null counts as empty.
    """
    data = (text or "").encode()
    words, lines = data.split(), [line for line in data.split(b"\n") if line]
    size, n = max(len(data), 1), max(len(words), 1)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _BYTE_SETS / size
    counts = Counter(words)
    ends = Counter(word[-1:] for word in counts)
    shouted = sum(len(line) for line in lines if line.isupper())
    return [
        *np.sqrt(shares).tolist(),
        math.log1p(len(data)),
        math.log1p(len(words)),
        size / n,
        math.log1p(max(map(len, counts), default=0)),
        len(counts) / n,
        len(counts) / n**0.8,
        max(counts.values(), default=0) / n,
        len(set(zip(words, words[1:], strict=False))) / n,
        len(set(lines)) / max(len(lines), 1),
        shouted / size,
        sum(ends[end] for end in (b"!", b"#", b"$", b"%", b"&", b"*", b"|")) / max(len(counts), 1),
    ]


def statistics_of(texts: Sequence[str | None]) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts], float).reshape(-1, N_STATISTICS)


@dataclass
class QualityModel:
    """Scores document statistics between 0 and 1; higher means label 1 is likelier."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features, whose products approximate a Gaussian kernel, and the statistics themselves."""
        scaled = np.clip((statistics - self.centre) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, scaled / 8, np.ones((len(scaled), 1))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.calibrated)


def isotonic(raw: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising line through (raw score, mean label) that fits best: pooled neighbours at their mean scores."""
    order = np.argsort(raw, kind="stable")
    blocks: list[tuple[float, float, float]] = []  # sum of labels, of scores, count
    for x, y in zip(raw[order].tolist(), labels[order].tolist(), strict=True):
        block = (y, x, 1.0)
        while blocks and blocks[-1][0] / blocks[-1][2] >= block[0] / block[2]:
            block = tuple(a + b for a, b in zip(blocks.pop(), block, strict=True))
        blocks.append(block)
    total, scores, count = np.array(blocks).T
    return scores / count, total / count


def _of_hash(salt: int, parts: int) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(parts))


def known_labels(labels: DataFrame, learn_from: Column, most_documents: int = 100_000, seed: int = 0) -> DataFrame:
    """``id, label`` (0 or 1) of the documents to learn from.

    ``most_documents`` bounds them; if more are labelled, a hash of the id chooses.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("id"), F.col("quality").cast("int").alias("label"))
    known = known.where(F.col("id").isNotNull() & F.col("label").isin(0, 1) & learn_from).distinct()
    share = min(1, most_documents / max(known.count(), 1))
    return known.where(_of_hash(seed, 1 << 40) < int(share * (1 << 40))).checkpoint()


def fit_quality(
    statistics: DataFrame, labels: DataFrame, kernel_features: int = 384, width: float = 4.0, ridge: float = 0.3, seed: int = 0
) -> QualityModel:
    """Fit on ``id, statistics`` of the documents in ``labels``, a table of bounded size (see ``known_labels``).

    Four fifths of them give the weights: every task sums the normal equations
    of its rows, and only these sums meet. The rest calibrates the scores. A
    repeated document counts once. Without rows every score is 0.5.
    """
    chosen = statistics.join(F.broadcast(labels), "id").groupBy("id", "label").agg(F.min("statistics").alias("statistics"))
    chosen = chosen.withColumn("calibrates", _of_hash(seed + 1, 5) == 0).repartition(max(1, labels.count() // 5000)).checkpoint()
    columns = [F.col("statistics")[i] for i in range(N_STATISTICS)]
    spread = chosen.select(*(f(c) for c in columns for f in (F.avg, F.stddev_pop))).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(
        centre=np.array([x or 0.0 for x in spread[::2]]),
        spread=np.array([x or 1.0 for x in spread[1::2]]),
        frequencies=rng.normal(size=(N_STATISTICS, kernel_features)) / width,
        phases=rng.uniform(0, 2 * np.pi, kernel_features),
        weights=np.zeros(kernel_features + N_STATISTICS + 1),
        raw=np.zeros(1),
        calibrated=np.full(1, 0.5),
    )
    size = len(model.weights)

    def partial_sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for part in parts:
            if len(part):
                x = model.features(np.stack(part["statistics"]))
                total += x.T @ np.column_stack([x, part["label"]])
        yield pd.DataFrame({"place": range(size), "sums": list(total)})

    def added(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"place": [key[0]], "sums": [np.sum(np.stack(parts["sums"]), axis=0)]})

    kind = "place int, sums array<double>"
    sums = chosen.where("NOT calibrates").mapInPandas(partial_sums, kind).groupBy("place").applyInPandas(added, kind)
    equations = np.array([row.sums for row in sums.orderBy("place").collect()]).reshape(-1, size + 1)  # fixed size
    if len(equations) and equations[-1, -2] > 0:
        model.weights = np.linalg.solve(equations[:, :-1] + ridge * np.eye(size), equations[:, -1])
        held = chosen.where("calibrates").select("statistics", "label").toPandas()  # a fifth of a bounded table
        if len(held):
            model.raw, model.calibrated = isotonic(
                model.features(np.stack(held["statistics"])) @ model.weights, held["label"].to_numpy(float)
            )
    return model


def document_statistics(documents: DataFrame) -> DataFrame:
    """``id, statistics`` for every document, from one pass over the texts."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            values = statistics_of(batch["text"].to_pylist())
            lists = pa.ListArray.from_arrays(np.arange(0, values.size + 1, N_STATISTICS, dtype=np.int32), values.ravel())
            yield pa.record_batch([batch["id"], lists], ["id", "statistics"])

    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    return texts.mapInArrow(measured, "id long, statistics array<double>")


def held_out(id_column: str) -> Column:
    """A fixed fifth of all documents, whose labels are never learned from."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def quality_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Quality of every whole text: ``doc_id, held_out, score, predicted``.

    ``predicted`` is 1 from ``threshold`` on. Only text statistics enter a
    score. Null and empty texts are scored as empty; repeated rows and null
    ids each get a row; without labels every score is 0.5. An empty table
    gives an empty result.
    """
    shared_work_dir(documents.sparkSession)
    statistics = document_statistics(documents).checkpoint()
    model = fit_quality(statistics, known_labels(labels, ~held_out("id")))
    score = F.pandas_udf(lambda s: pd.Series(model.score(np.stack(s)) if len(s) else [], dtype=float), "double")
    scored = statistics.select(F.col("id").alias("doc_id"), score("statistics").alias("score"))
    return scored.select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def good_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents whose quality score reaches ``threshold``, with their own columns."""
    shared_work_dir(documents.sparkSession)
    known = known_labels(labels, ~held_out("id"))
    examples = documents.select(F.col("doc_id").cast("long"), "text").join(
        F.broadcast(known.select(F.col("id").alias("doc_id"))), "doc_id", "left_semi"
    )
    model = fit_quality(document_statistics(examples), known)
    score = F.pandas_udf(lambda texts: pd.Series(model.score(statistics_of(texts)), dtype=float), "double")
    return documents.where(score(F.col("text").cast("string")) >= threshold)
