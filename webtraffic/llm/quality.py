"""Document quality scores: random Fourier features, ridge regression and isotonic calibration.

Statistics of the whole text (lengths, shares of character classes, repetition)
go through random cosines whose products approximate a Gaussian kernel.  Every
partition sums its part of the normal equations, so any number of labelled
documents gives a system of fixed size, and the solved scores are calibrated to
probabilities on labelled documents that the regression has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtraffic.llm.tokens import in_text_batches
from webtraffic.session import staged

COSINES = 256
RIDGE = 1e-3
CALIBRATION_STEPS = 1000
NEUTRAL = 0.5
EDGE = 3.0
LEAST_SCALE = 0.05

# Byte classes whose shares of a text are statistics.
_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\n", b".,;:", b"!?",
    b"|", b"#$%&*@^~", b"()[]{}<>", b"'\"`", b"-_/\\+=", bytes(range(128, 256)),
]
_SHARES = np.array([[byte in members for members in _CLASSES] for byte in range(256)], float)
N_STATISTICS = len(_CLASSES) + 7


def statistics(text: str | None) -> np.ndarray:
    """Statistics of a whole text; all zero for a null or empty one."""
    data = (text or "").encode()
    if not data:
        return np.zeros(N_STATISTICS)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    share = counts[counts > 0] / len(data)
    words, lines = data.split(), data.split(b"\n")
    n = max(1, len(words))
    return np.concatenate(
        [
            np.sqrt(counts @ _SHARES / len(data)),
            [
                np.log1p(len(data)),
                np.log1p(len(words)),
                np.log1p(len(data) / n),
                np.log1p(len(lines)),
                # Distinct words fall with length, so their number is compared on a log scale.
                np.log1p(len(set(words))) / np.log1p(n),
                len(set(lines)) / len(lines),
                -(share * np.log2(share)).sum(),
            ],
        ]
    )


def with_statistics(docs: DataFrame, text: str = "text", name: str = "statistics") -> DataFrame:
    """Add the statistics of each whole text as an array of doubles."""

    @F.pandas_udf("array<double>")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    return in_text_batches(docs).withColumn(name, compute(F.col(text)))


@dataclass
class QualityModel:
    """Fitted arrays of fixed size; ``weights`` is None when there was nothing to learn from."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    calibrated: np.ndarray | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        # Beyond the learned range a kernel knows nothing; such documents count as its edge.
        usual = np.clip((stats - self.mean) / self.scale, -EDGE, EDGE)
        cosines = np.cos(usual @ self.frequencies + self.phases)
        return np.column_stack([cosines, np.ones(len(stats))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        if self.weights is None:
            return np.full(len(stats), NEUTRAL)
        return np.interp(self.features(stats) @ self.weights, self.raw, self.calibrated)


def fit(labelled: DataFrame, label: str = "label", stats: str = "statistics", seed: int = 42) -> QualityModel:
    """Fit on all rows of ``labelled``: text statistics and a 0/1 label.

    Rows with a null label are left out.  A quarter of the rows, picked by a
    hash of their statistics, calibrates the scores.  Only sums and counts of
    fixed size reach the driver.  Without rows every score is ``NEUTRAL``.
    """
    rows = staged(
        labelled.where(F.col(label).isNotNull()).select(
            F.col(stats).alias("statistics"),
            F.col(label).cast("double").alias("label"),
            (F.pmod(F.xxhash64(stats), F.lit(4)) == 0).alias("calibrates"),
        ),
        "labelled-statistics",
    )
    moments = (
        rows.select(F.posexplode("statistics").alias("at", "value"))
        .groupBy("at")
        .agg(F.avg("value"), F.stddev_pop("value"))
        .orderBy("at")
        .collect()
    )
    rng = np.random.default_rng(seed)
    mean, scale = (np.array([r[i] for r in moments] or np.zeros(N_STATISTICS)) for i in (1, 2))
    scale = np.maximum(scale, LEAST_SCALE)
    # A kernel as wide as the typical distance between two documents.
    frequencies = rng.normal(size=(N_STATISTICS, COSINES)) / np.sqrt(N_STATISTICS)
    model = QualityModel(mean, scale, frequencies, rng.uniform(0, 2 * np.pi, COSINES))
    if not moments:
        return model

    size = COSINES + 1

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            x = model.features(np.stack(batch["statistics"].to_numpy()))
            total += x.T @ np.column_stack([x, batch["label"]])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            for sums in batch["sums"]:
                total += np.frombuffer(sums).reshape(total.shape)
        yield pd.DataFrame({"sums": [total.tobytes()]})

    learning = rows.where("not calibrates")
    partial = learning.select("statistics", "label").mapInPandas(equations, "sums binary")
    sums = partial.repartition(8).mapInPandas(add, "sums binary").collect()
    total = sum(np.frombuffer(r.sums).reshape(size, size + 1) for r in sums)
    n = total[-1, -2]
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * max(n, 1) * np.eye(size), total[:, -1])

    @F.pandas_udf("double")
    def raw(stats: pd.Series) -> pd.Series:
        return pd.Series(model.features(np.stack(stats.to_numpy())) @ model.weights)

    # Scores lie around 0 to 1; steps of a thousandth bound what is collected.
    step = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), raw("statistics"))) * CALIBRATION_STEPS)
    counts = (
        rows.where("calibrates").groupBy(step.alias("step")).agg(F.sum("label"), F.count("label")).orderBy("step").collect()
    )
    steps = [(r[0] / CALIBRATION_STEPS, r[1], r[2]) for r in counts] or [(0.0, 0.0, 1), (1.0, 1.0, 1)]
    model.raw, model.calibrated = isotonic(steps)
    return model


def isotonic(steps: list[tuple[float, float, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Rising curve closest to the label shares of ``(score, label sum, rows)`` in score order.

    Neighbouring steps that fall are pooled; each pool becomes one point at its
    mean score, and scores between two points are interpolated.
    """
    pools: list[list[float]] = []
    for score, ones, n in steps:
        pools.append([score * n, ones, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    scores, ones, n = np.array(pools).T
    return scores / n, ones / n


def with_scores(docs: DataFrame, model: QualityModel, stats: str = "statistics", name: str = "score") -> DataFrame:
    """Add each document's calibrated score between 0 and 1."""

    @F.pandas_udf("double")
    def score(stats: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(stats.to_numpy())) if len(stats) else [], dtype="float64")

    return docs.withColumn(name, score(F.col(stats)))
