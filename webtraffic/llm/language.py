"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each word of a text in both directions and labels every byte
position with language probabilities; a document's probabilities pool those of
all its positions.  It is trained here, in numpy, by backpropagation through
time.  A task runs the network once per distinct word and adds up the results,
which gives the same pooled values as running it along the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtraffic.llm.tokens import batches_of, in_text_batches

UNDETERMINED = "und"
HIDDEN = 12
WORD_BYTES = 24
SAMPLE_DOCUMENTS = 400  # per language
STEPS = 1500
BATCH = 512
KNOWN_WORDS = 500_000


def words_of(text: str | None) -> list[bytes]:
    """Words between white space; longer ones continue as further words."""
    words = (text or "").encode().split()
    if len(max(words, key=len, default=b"")) > WORD_BYTES:
        words = [w[i : i + WORD_BYTES] for w in words for i in range(0, len(w), WORD_BYTES)]
    return words


class Direction:
    """One gated recurrent layer: update gate, reset gate, candidate state."""

    def __init__(self, rng: np.random.Generator, languages: int):
        self.inputs = rng.normal(0, 0.3, (256, 3 * HIDDEN)).astype(np.float32)
        self.recurrent = rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN)).astype(np.float32)
        self.output = rng.normal(0, 0.3, (HIDDEN, languages)).astype(np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output]

    def run(self, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States at each position of words of equal length; ``keep`` gathers what training needs."""
        state = np.zeros((len(data), HIDDEN), np.float32)
        states = np.empty((data.shape[1], len(data), HIDDEN), np.float32)
        for t, column in enumerate(data.T):
            given = self.inputs[column]
            gates = given[:, : 2 * HIDDEN] + state @ self.recurrent[:, : 2 * HIDDEN]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            candidate = np.tanh(given[:, 2 * HIDDEN :] + (reset * state) @ self.recurrent[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((state, update, reset, candidate))
            state = state + update * (candidate - state)
            states[t] = state
        return states

    def gradients(self, data: np.ndarray, states: np.ndarray, kept: list, errors: np.ndarray) -> list[np.ndarray]:
        """Backpropagate the output errors of every position through time."""
        inputs, recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        output = np.einsum("tbh,tbl->hl", states, errors)
        later = np.zeros_like(states[0])
        for t in range(len(kept) - 1, -1, -1):
            before, update, reset, candidate = kept[t]
            d_state = errors[t] @ self.output.T + later
            d_update = d_state * (candidate - before) * update * (1 - update)
            d_candidate = d_state * update * (1 - candidate**2)
            d_gated = d_candidate @ self.recurrent[:, 2 * HIDDEN :].T
            d_reset = d_gated * before * reset * (1 - reset)
            d_gates = np.concatenate([d_update, d_reset], axis=1)
            recurrent[:, : 2 * HIDDEN] += before.T @ d_gates
            recurrent[:, 2 * HIDDEN :] += (reset * before).T @ d_candidate
            np.add.at(inputs, data[:, t], np.concatenate([d_gates, d_candidate], axis=1))
            later = d_state * (1 - update) + d_gates @ self.recurrent[:, : 2 * HIDDEN].T + d_gated * reset
        return [inputs, recurrent, output]


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Direction
    backward: Direction
    bias: np.ndarray

    def positions(self, data: np.ndarray) -> np.ndarray:
        """Log-probabilities at each position of words of equal length: position, word, language."""
        ahead = self.forward.run(data) @ self.forward.output
        behind = (self.backward.run(data[:, ::-1]) @ self.backward.output)[::-1]
        return _log_softmax(ahead + behind + self.bias)

    def word_sums(self, words: list[bytes]) -> np.ndarray:
        """Log-probabilities summed over the positions of each word."""
        sums = np.zeros((len(words), len(self.languages)), np.float32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            for part in np.array_split(at, len(at) // 8192 + 1):
                data = np.frombuffer(b"".join([words[i] for i in part]), np.uint8).reshape(-1, length)
                sums[part] = self.positions(data).sum(axis=0)
        return sums


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=-1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=-1, keepdims=True))


def sample_words(docs: DataFrame, lang: str = "lang", text: str = "text", documents: int = SAMPLE_DOCUMENTS) -> pd.DataFrame:
    """All words of about ``documents`` distinct texts per language, picked by a hash of the text."""
    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    texts = known.select("lang", F.xxhash64("text").alias("key")).distinct()
    counts = {r.lang: r["count"] for r in texts.groupBy("lang").count().collect()}
    if not counts:
        return pd.DataFrame({"lang": [], "words": []})
    shares = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, documents / n))])
    picked = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < shares[F.col("lang")] * 1_000_003).distinct()
    sample = picked.toPandas()
    return pd.DataFrame({"lang": sample["lang"], "words": [words_of(t) for t in sample["text"]]})


def train(sample: pd.DataFrame, steps: int = STEPS, seed: int = 42) -> LanguageModel:
    """Train on words labelled with their document's language, each language weighing the same."""
    languages = sorted(set(sample["lang"]))
    rng = np.random.default_rng(seed)
    model = LanguageModel(
        languages, Direction(rng, len(languages)), Direction(rng, len(languages)), np.zeros(len(languages), np.float32)
    )
    by_length: dict[int, list[list[bytes]]] = {}
    for i, language in enumerate(languages):
        for words in sample["words"][sample["lang"] == language]:
            for word in words:
                by_length.setdefault(len(word), [[] for _ in languages])[i].append(bytes(word))
    if len(languages) < 2 or not by_length:
        return model
    lengths = sorted(by_length)
    weight = np.array([length * sum(map(len, by_length[length])) for length in lengths], float)
    parameters = [*model.forward.parameters(), *model.backward.parameters(), model.bias]
    first, second = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    for step in range(1, steps + 1):
        groups = by_length[lengths[rng.choice(len(lengths), p=weight / weight.sum())]]
        present = [i for i, words in enumerate(groups) if words]
        label = rng.choice(present, BATCH)
        words = [groups[i][rng.integers(len(groups[i]))] for i in label]
        data = np.frombuffer(b"".join(words), np.uint8).reshape(BATCH, -1)
        kept_ahead, kept_behind = [], []
        ahead = model.forward.run(data, kept_ahead)
        behind = model.backward.run(data[:, ::-1], kept_behind)
        errors = np.exp(
            _log_softmax(ahead @ model.forward.output + (behind @ model.backward.output)[::-1] + model.bias)
        )
        errors[:, np.arange(BATCH), label] -= 1
        errors /= BATCH * data.shape[1]
        gradients = [
            *model.forward.gradients(data, ahead, kept_ahead, errors),
            *model.backward.gradients(data[:, ::-1], behind, kept_behind, errors[::-1]),
            errors.sum(axis=(0, 1)),
        ]
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for p, g, m, v in zip(parameters, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def with_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` for each whole text.

    Null texts, texts without a letter, and all texts when nothing was learned
    are ``und`` with score 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        number: dict[bytes, int] = {}
        sums = np.zeros((0, len(model.languages)), np.float32)
        for texts in batches:
            rows = []
            for part in batches_of(texts):
                lists = [words_of(t) if model.languages and t and any(map(str.isalpha, t)) else [] for t in texts.iloc[part]]
                if len(number) > KNOWN_WORDS:
                    number, sums = {}, sums[:0]
                new = list(set().union(*lists).difference(number))
                number.update(zip(new, range(len(number), len(number) + len(new))))
                sums = np.concatenate([sums, model.word_sums(new)])
                rows += [_pooled(model, words, number, sums) for words in lists]
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return in_text_batches(docs).withColumn("_language", predict(F.col(text))).select(
        *[c for c in docs.columns if c not in ("lang_pred", "score")], "_language.lang_pred", "_language.score"
    )


def _pooled(model: LanguageModel, words: list[bytes], number: dict, sums: np.ndarray) -> tuple[str, float]:
    if not words or not model.languages:
        return UNDETERMINED, 0.0
    at = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    mean = sums[at].sum(axis=0, dtype=np.float64) / sum(map(len, words))
    share = np.exp(_log_softmax(mean))
    best = int(share.argmax())
    return model.languages[best], float(share[best])
