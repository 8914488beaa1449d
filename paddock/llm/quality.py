"""Text quality by a generalised additive model with pairwise interactions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.batches import map_texts

FEATURES = (
    "log_words",
    "word_length",
    "distinct_words",
    "upper_case",
    "digits",
    "white_space",
    "non_ascii",
    "sentence_signs",
    "other_signs",
    "commonest_sign",
    "line_length",
    "distinct_lines",
    "closed_lines",
)
#: Documents scored from here on are kept.
KEEP = 0.3

_BYTES = np.arange(256)
_CHARS = bytes(range(256)).decode("latin-1")
_KINDS = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 48) & (_BYTES <= 57),
        np.isin(_BYTES, [9, 10, 11, 12, 13, 32]),
        _BYTES >= 128,
        np.array([c in ".,;:?'\"()-" for c in _CHARS]),
        np.array([c in "!#$%&*+/<=>@[\\]^_`{|}~" for c in _CHARS]),
    ]
).astype(float)
_SIGNS = _KINDS[5] > 0


def text_features(text: str) -> tuple[float, ...]:
    """The numbers of ``FEATURES`` for a whole text; all 0 for an empty one."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    if not words:
        return (0.0,) * len(FEATURES)
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    lines = [line for line in data.split(b"\n") if line.strip()]
    closed = sum(line.rstrip()[-1:] in b".?!:;\"" for line in lines)
    return (
        float(np.log1p(len(words))),
        sum(map(len, words)) / len(words),
        len(set(words)) / len(words),
        *(_KINDS @ counts / len(data)).tolist(),
        float(counts[_SIGNS].max()) / len(data),
        float(np.log1p(len(words) / len(lines))),
        len(set(lines)) / len(lines),
        closed / len(lines),
    )


@dataclass(frozen=True)
class AdditiveModel:
    """A score is the logistic of ``base`` plus one table entry per feature and feature pair."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        at = self.bins(x)
        total = np.full(len(x), self.base)
        for i, table in enumerate(self.tables):
            total += table[at[:, i]]
        for i, j, table in self.pairs:
            total += table[at[:, i], at[:, j]]
        return 1 / (1 + np.exp(-total))


def fit_additive_model(
    x: np.ndarray, y: np.ndarray, bins: int = 64, rounds: int = 150, pair_bins: int = 8, pairs: int = 5, rate: float = 0.1
) -> AdditiveModel:
    """Boost one feature after the other, round by round, then the strongest pairs.

    Each step fits a tree of at most four leaves to the gradients by bin and adds
    it to the feature's table. With the single features done, every pair is tried
    on what is left over, and the best few get tables of their own.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    steps = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(c, steps)) if len(c) else np.empty(0) for c in x.T]
    model = AdditiveModel(base, edges, [np.zeros(len(e) + 1) for e in edges], [])
    if not 0 < y.sum() < len(y):
        return model
    at = model.bins(x)
    total = np.full(len(y), base)

    def gradients(where: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(where, y - p, size), np.bincount(where, p * (1 - p), size)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            step = rate * _tree(*gradients(at[:, i], len(table)), depth=2)
            table += step
            total += step[at[:, i]]
    coarse = [np.arange(len(t)) * pair_bins // len(t) for t in model.tables]
    cells = {
        (i, j): coarse[i][at[:, i]] * pair_bins + coarse[j][at[:, j]] for i in range(x.shape[1]) for j in range(i)
    }
    gain = {}
    for pair, where in cells.items():
        g, h = gradients(where, pair_bins**2)
        gain[pair] = (g**2 / (h + 1)).sum()
    for i, j in sorted(gain, key=gain.get, reverse=True)[:pairs]:
        table = np.zeros(pair_bins**2)
        for _ in range(rounds // 5):
            g, h = gradients(cells[i, j], len(table))
            step = rate * g / (h + 5)
            table += step
            total += step[cells[i, j]]
        grid = table.reshape(pair_bins, pair_bins)
        model.pairs.append((i, j, grid[np.ix_(coarse[i], coarse[j])]))
    return model


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values by bin of a tree split where the gradients differ most."""
    value = np.full(len(g), g.sum() / (h.sum() + 1))
    if depth and len(g) > 1:
        left_g, left_h = g.cumsum()[:-1], h.cumsum()[:-1]
        gain = left_g**2 / (left_h + 1) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + 1)
        cut = int(gain.argmax()) + 1
        value[:cut], value[cut:] = _tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)
    return value


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_quality_model(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> AdditiveModel:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of ``doc_id``.

    Held-out documents are left out, and so are null labels. Repeated labels of a
    document count once, the lowest. Only the sample's features reach the driver.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id")
    known = known.agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").join(known, "doc_id").repartition("doc_id")
    columns = ", ".join(f"{c} double" for c in FEATURES)
    found = map_texts(texts, columns, lambda: text_features).join(known, "doc_id").orderBy("doc_id", *FEATURES).toPandas()
    return fit_additive_model(found[list(FEATURES)].to_numpy(dtype=float), found["quality"].to_numpy(dtype=float))


def quality_scores(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id, score`` of every row: higher scores read more like kept text; null texts count as empty."""

    def score(texts: list[str]) -> list[tuple]:
        return [(s,) for s in model.score(np.array([text_features(t) for t in texts])).tolist()]

    return map_texts(docs, "score double", lambda: score, by_batch=True)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and whether it is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_scores(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= KEEP).cast("int").alias("predicted"),
    )
