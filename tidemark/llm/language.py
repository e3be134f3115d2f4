"""Language identification by a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
TRAINING_DOCUMENTS = 1000
TRAINING_WORDS = 10_000
WORDS_OF_TEXT = 200
LONGEST = 32
_LETTERS = regex.compile(r"\p{L}+")
_RESULT = "struct<lang:string,score:double>"
_ARROW_RESULT = pa.struct([("lang", pa.string()), ("score", pa.float64())])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + np.float32(0.5)


class Direction:
    """A gated recurrent layer that reads bytes in one direction."""

    def __init__(self, hidden: int, random: np.random.Generator):
        scale = 1 / np.sqrt(hidden)
        self.hidden = hidden
        self.weights = {
            "bytes": random.normal(0, 0.3, (257, 3 * hidden)).astype(np.float32),
            "gates": random.normal(0, scale, (hidden, 2 * hidden)).astype(np.float32),
            "new": random.normal(0, scale, (hidden, hidden)).astype(np.float32),
        }

    def forward(self, codes: np.ndarray, inside: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after every byte, of ``codes`` (steps by words); outside a word the state stays."""
        n, w = self.hidden, self.weights
        h = np.zeros((codes.shape[1], n), np.float32)
        states = np.empty((*codes.shape, n), np.float32)
        for t in range(len(codes)):
            x = w["bytes"][codes[t]]
            gates = _sigmoid(x[:, : 2 * n] + h @ w["gates"])
            reset, update = gates[:, :n], gates[:, n:]
            new = np.tanh(x[:, 2 * n :] + (reset * h) @ w["new"])
            step = (1 - update) * inside[t][:, None]
            if keep is not None:
                keep.append((h, reset, update, new))
            h = h + step * (new - h)
            states[t] = h
        return states

    def backward(self, codes: np.ndarray, inside: np.ndarray, kept: list, above: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients by backpropagation through time; ``above`` holds those of the states."""
        n, w = self.hidden, self.weights
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        later = np.zeros((codes.shape[1], n), np.float32)
        for t in range(len(codes) - 1, -1, -1):
            h, reset, update, new = kept[t]
            d = (above[t] + later) * inside[t][:, None]
            d_new = d * (1 - update) * (1 - new * new)
            d_inner = d_new @ w["new"].T
            d_gates = np.concatenate(
                [d_inner * h * reset * (1 - reset), d * (h - new) * update * (1 - update)], axis=1
            )
            grads["new"] += (reset * h).T @ d_new
            grads["gates"] += h.T @ d_gates
            np.add.at(grads["bytes"], codes[t], np.concatenate([d_gates, d_new], axis=1))
            later = (above[t] + later) - d + d * update + d_inner * reset + d_gates @ w["gates"].T
        return grads


@dataclass
class LanguageModel:
    """Two directions and a softmax that labels every byte position."""

    languages: list[str]
    ahead: Direction
    back: Direction
    out: dict[str, np.ndarray]

    @classmethod
    def new(cls, languages: Sequence[str], hidden: int, seed: int = 7) -> LanguageModel:
        random = np.random.default_rng(seed)
        out = {"w": random.normal(0, 0.1, (2 * hidden, len(languages))).astype(np.float32),
               "b": np.zeros(len(languages), np.float32)}
        return cls(list(languages), Direction(hidden, random), Direction(hidden, random), out)

    def _positions(self, codes: np.ndarray, inside: np.ndarray, keep: tuple[list, list] | None = None) -> tuple:
        ahead = self.ahead.forward(codes, inside, keep and keep[0])
        back = self.back.forward(codes[::-1], inside[::-1], keep and keep[1])[::-1]
        states = np.concatenate([ahead, back], axis=2)
        scores = states @ self.out["w"] + self.out["b"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return states, scores / scores.sum(axis=2, keepdims=True)

    def word_evidence(self, words: Sequence[str]) -> np.ndarray:
        """For each word, the sum over its bytes of the log probability of each language, and the number of bytes."""
        pieces = [(i, piece) for i, w in enumerate(words) for piece in cut(w)]
        out = np.zeros((len(words), len(self.languages) + 1), np.float32)
        pieces.sort(key=lambda p: len(p[1]))
        for start in range(0, len(pieces), 2048):
            owners, part = zip(*pieces[start : start + 2048], strict=True)
            codes, inside = padded(part)
            _, probability = self._positions(codes, inside)
            labels = (np.log(probability + 1e-4) * inside[:, :, None]).sum(axis=0)
            np.add.at(out, list(owners), np.column_stack([labels, inside.sum(axis=0)]))
        return out

    def train(self, words: list[bytes], labels: np.ndarray, epochs: int, rate: float, batch: int = 512, seed: int = 7) -> None:
        """Minimises the cross entropy of every position by backpropagation through time (Adam steps)."""
        random = np.random.default_rng(seed)
        groups = {"ahead": self.ahead.weights, "back": self.back.weights, "out": self.out}
        moments = {(g, k): [np.zeros_like(v), np.zeros_like(v)] for g, ws in groups.items() for k, v in ws.items()}
        steps = 0
        for epoch in range(epochs):
            order = random.permutation(len(words))
            for start in range(0, len(order), batch):
                part = order[start : start + batch]
                codes, inside = padded([words[i] for i in part])
                kept: tuple[list, list] = ([], [])
                states, error = self._positions(codes, inside, kept)
                error[:, np.arange(len(part)), labels[part]] -= 1
                error *= inside[:, :, None] / inside.sum()
                above = error @ self.out["w"].T
                n = self.ahead.hidden
                grads = {
                    "out": {"w": states.reshape(-1, 2 * n).T @ error.reshape(-1, error.shape[2]), "b": error.sum(axis=(0, 1))},
                    "ahead": self.ahead.backward(codes, inside, kept[0], above[:, :, :n]),
                    "back": self.back.backward(codes[::-1], inside[::-1], kept[1], above[::-1, :, n:]),
                }
                steps += 1
                speed = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**steps) / (1 - 0.9**steps)
                for (g, k), (first, second) in moments.items():
                    d = grads[g][k]
                    first += 0.1 * (d - first)
                    second += 0.001 * (d * d - second)
                    groups[g][k] -= (speed * first / (np.sqrt(second) + 1e-8)).astype(np.float32)


def padded(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes as steps by words, and where a word has a byte; 256 stands outside."""
    lengths = np.array([len(w) for w in words])
    inside = np.arange(lengths.max())[None, :] < lengths[:, None]
    codes = np.full(inside.shape, 256, np.int64)
    codes[inside] = np.frombuffer(b"".join(words), np.uint8)
    return np.ascontiguousarray(codes.T), np.ascontiguousarray(inside.T.astype(np.float32))


def cut(word: str) -> list[bytes]:
    """A run of letters in pieces of at most ``LONGEST`` bytes."""
    raw = word.encode()
    return [raw[at : at + LONGEST] for at in range(0, len(raw), LONGEST)]


def words_of(text: str) -> Counter:
    """A text's runs of letters, lower-cased, with counts."""
    return Counter(_LETTERS.findall(text.lower()))


def learn(
    labelled: DataFrame, documents: int = TRAINING_DOCUMENTS, words: int = TRAINING_WORDS, of_text: int = WORDS_OF_TEXT,
    hidden: int = 16, epochs: int = 3,
) -> LanguageModel | None:
    """Trains on ``(text, lang)``; null without any labelled letters.

    The driver gets ``of_text`` different words, drawn from anywhere in the text,
    of about ``documents`` texts of each language, or of all if it has no more.
    Of these words,
    up to ``words`` a language are learnt from. A language with fewer has them
    repeated, so that rare languages weigh as much as common ones.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    shares = known.groupBy("lang").agg((documents / F.count("*")).alias("share"))
    different = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    sample = (
        known.join(F.broadcast(shares), "lang").where(F.rand(17) < F.col("share"))
        .select("lang", F.slice(F.shuffle(different, F.lit(17)), 1, of_text).alias("words"))
        .collect()
    )
    of: dict[str, set[bytes]] = {}
    for r in sample:
        of.setdefault(r["lang"], set()).update(w for word in r["words"] for run in words_of(word) for w in cut(run))
    languages = sorted(lang for lang, found in of.items() if found)
    if not languages:
        return None
    random = np.random.default_rng(3)
    drawn = [[found[i] for i in random.permutation(len(found))[:words]] for found in (sorted(of[lang]) for lang in languages)]
    most = max(map(len, drawn))
    examples = [found[i % len(found)] for found in drawn for i in range(most)]
    model = LanguageModel.new(languages, hidden)
    model.train(examples, np.repeat(np.arange(len(languages)), most), epochs, 0.01)
    return model


def language(text: Column, model: LanguageModel | None) -> Column:
    """``struct<lang, score>`` of every whole text.

    The network labels every position, reading each run of letters both ways;
    the positions' log probabilities are averaged and scaled into the
    document's probabilities. A run of letters always gets the same labels, so
    a task computes each run once. A null text or one without letters is
    ``und`` with score 0, as is every text if there was nothing to learn from.
    """

    @F.arrow_udf(_RESULT)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        evidence = model and Evidence(model)
        for texts in batches:
            rows = []
            for start in range(0, len(texts), 256):
                rows += _predict([words_of(t or "") for t in texts[start : start + 256].to_pylist()], evidence)
            yield pa.array([{"lang": lang, "score": score} for lang, score in rows], _ARROW_RESULT)

    # Not repeated where a filter and a projection both use the result.
    return predict.asNondeterministic()(text)


class Evidence:
    """What the network says of each word, computed once while at most ``size`` words are held."""

    def __init__(self, model: LanguageModel, size: int = 200_000):
        self.model, self.size = model, size
        self.rows: dict[str, int] = {}
        self.values = np.zeros((1024, len(model.languages) + 1), np.float32)

    def add(self, texts: list[Counter]) -> None:
        missing = list({w for t in texts for w in t if w not in self.rows})
        if len(self.rows) + len(missing) > self.size:
            self.rows.clear()
            missing = list({w for t in texts for w in t})
        first, last = len(self.rows), len(self.rows) + len(missing)
        if last > len(self.values):
            self.values = np.resize(self.values, (max(last, 2 * len(self.values)), self.values.shape[1]))
        self.values[first:last] = self.model.word_evidence(missing)
        self.rows.update(zip(missing, range(first, last), strict=True))

    def of(self, words: Counter) -> np.ndarray:
        at = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        return np.fromiter(words.values(), np.float32, len(words)) @ self.values[at]


def _predict(texts: list[Counter], evidence: Evidence | None) -> list[tuple[str, float]]:
    if evidence is None:
        return [(UNDETERMINED, 0.0)] * len(texts)
    evidence.add(texts)
    out = []
    for words in texts:
        if not words:
            out.append((UNDETERMINED, 0.0))
            continue
        total = evidence.of(words)
        pooled = total[:-1] / total[-1] * min(total[-1], 20.0)
        share = np.exp(pooled - pooled.max())
        share /= share.sum()
        out.append((evidence.model.languages[int(share.argmax())], float(share.max())))
    return out
