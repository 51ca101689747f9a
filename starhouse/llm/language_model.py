"""Scores texts by masked pseudo-likelihood: how well a small network guesses every character from both sides."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters on either side that the network sees, and bits per character class.
SIDE, BITS = 2, 5
CLASSES = 1 << BITS
_WINDOW = 2 * SIDE + 1
_EDGE, _SPACE, _DIGIT, _MARK = 0, 27, 28, 29
# Characters handled at once; memory stays flat for texts of any length.
_BLOCK = 1 << 18


@cache
def _class_of() -> np.ndarray:
    """The class of every code point of the basic plane: 26 for letters, then space, digit, mark; 0 is outside texts.

    Neighbouring letters of other scripts than Latin get different classes, so
    that the order of letters tells words from noise in any script.
    """
    table = np.full(1 << 16, _MARK, dtype=np.uint8)
    for code in range(1 << 16):
        char = unicodedata.normalize("NFKD", chr(code))[0].lower()
        if "a" <= char <= "z":
            table[code] = ord(char) - ord("a") + 1
        elif char.isspace():
            table[code] = _SPACE
        elif char.isdigit():
            table[code] = _DIGIT
        elif char.isalpha():
            table[code] = ord(char) % 26 + 1
    return table


def windows(text: str | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (surroundings, character) codes, one pair for every character of the text."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    for at in range(0, len(codes), _BLOCK):
        part = codes[max(0, at - SIDE) : at + _BLOCK + SIDE]
        classes = _class_of()[np.minimum(part, 0xFFFF)].astype(np.uint32)
        n = min(_BLOCK, len(codes) - at)
        classes = np.concatenate([np.full(max(0, SIDE - at), _EDGE, np.uint32), classes, np.full(SIDE, _EDGE, np.uint32)])
        around = np.zeros(n, dtype=np.uint32)
        for k in (*range(SIDE), *range(SIDE + 1, _WINDOW)):
            around = (around << np.uint32(BITS)) | classes[k : k + n]
        yield around, classes[SIDE : SIDE + n]


def window_counts(docs: DataFrame) -> DataFrame:
    """How often every window of characters occurs in all texts: (window, n). The window's last bits are its middle."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(1 << (BITS * _WINDOW), dtype=np.uint32)
        for batch in batches:
            for text in batch["text"]:
                for around, middle in windows(text):
                    np.add.at(seen, (around << np.uint32(BITS)) | middle, np.uint32(1))
        found = np.flatnonzero(seen)
        for at in range(0, len(found), 1 << 20):
            part = found[at : at + (1 << 20)]
            yield pd.DataFrame({"window": part.astype(np.int32), "n": seen[part].astype(np.int64)})

    return docs.select("text").mapInPandas(count, "window int, n long").groupBy("window").agg(F.sum("n").alias("n"))


@dataclass
class CharacterModel:
    """The trained network: an embedding per side position, one hidden layer, a softmax over character classes."""

    embedding: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def forward(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Positions' classes, their embeddings, the hidden layer and the log-probabilities for coded surroundings."""
        places = (around[:, None] >> (BITS * np.arange(2 * SIDE - 1, -1, -1))) & (CLASSES - 1)
        inputs = self.embedding[np.arange(2 * SIDE), places].reshape(len(around), -1)
        hidden = np.tanh(inputs @ self.hidden + self.hidden_bias)
        logits = hidden @ self.output + self.output_bias
        logits -= logits.max(axis=1, keepdims=True)
        return places, inputs, hidden, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    @cached_property
    def table(self) -> np.ndarray:
        """The network's answer for every possible surrounding, worked out once per process."""
        step = 1 << 14
        return np.concatenate([self.forward(np.arange(at, at + step))[3].astype(np.float16)
                               for at in range(0, 1 << (BITS * 2 * SIDE), step)]).ravel()

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "table"}

    def score(self, text: str | None) -> tuple[int, float]:
        """The number of characters and the sum of their log-probabilities given both sides."""
        n, total = 0, 0.0
        for around, middle in windows(text):
            n += len(middle)
            total += float(self.table[(around << np.uint32(BITS)) | middle].sum(dtype=np.float64))
        return n, total


def train(window: np.ndarray, n: np.ndarray, width: int = 12, hidden: int = 64, passes: int = 8, batch: int = 8192,
          rate: float = 0.01, seed: int = 0) -> CharacterModel:
    """Fit the network with Adam in `passes` over all windows, weighted by how often they occur.

    A frequent window is dealt into several examples of equal weight, none
    above the average of all windows, so the number of steps grows with the
    number of different windows and every one of them is learned from.
    """
    rng = np.random.default_rng(seed)
    f = np.float32
    model = CharacterModel(
        rng.normal(0, 0.3, (2 * SIDE, CLASSES, width)).astype(f), rng.normal(0, 0.15, (2 * SIDE * width, hidden)).astype(f),
        np.zeros(hidden, f), np.zeros((hidden, CLASSES), f), np.zeros(CLASSES, f))
    if not len(window):
        return model
    copies = np.ceil(n / n.mean()).astype(np.int64)
    example, weight = np.repeat(window, copies), np.repeat(n / copies / n.mean(), copies).astype(f)
    batch = min(batch, len(example))
    per_pass = len(example) // batch
    steps = passes * per_pass
    names = ("embedding", "hidden", "hidden_bias", "output", "output_bias")
    first, second = ({k: np.zeros_like(getattr(model, k)) for k in names} for _ in range(2))
    for step in range(1, steps + 1):
        if step % per_pass == 1 % per_pass:
            order = rng.permutation(len(example))
        # The last batch of a pass takes what is left over.
        at = (step - 1) % per_pass
        chosen = order[at * batch : (at + 1) * batch if at + 1 < per_pass else None]
        drawn, share = example[chosen], weight[chosen]
        places, inputs, layer, logp = model.forward(drawn >> BITS)
        error = np.exp(logp)
        error[np.arange(len(drawn)), drawn & (CLASSES - 1)] -= 1
        error *= (share / share.sum())[:, None]
        back = (error @ model.output.T) * (1 - layer**2)
        into = (back @ model.hidden.T).reshape(len(drawn), 2 * SIDE, width)
        embedding = np.zeros_like(model.embedding)
        np.add.at(embedding, (np.arange(2 * SIDE), places), into)
        grads = (embedding, inputs.T @ back, back.sum(axis=0), layer.T @ error, error.sum(axis=0))
        pace = rate * (1 - step / (steps + 1))
        for k, g in zip(names, grads, strict=True):
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            change = pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
            setattr(model, k, (getattr(model, k) - change).astype(f))
    return model


def fit(docs: DataFrame) -> CharacterModel:
    """Train on the window counts of all texts.

    The counts are gathered from the whole corpus, and only the table of
    distinct windows reaches the driver: its size is bounded by the alphabet
    of character classes, not by the corpus.
    """
    counts = window_counts(docs).toPandas().sort_values("window")
    return train(counts["window"].to_numpy(dtype=np.int64), counts["n"].to_numpy())


def with_likelihood(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """`docs` with a struct column `likelihood`: n_tokens, log_prob and log_prob_per_token.

    Tokens are characters. Null and empty texts have none, log_prob 0 and a null average. A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("n_tokens long, log_prob double")
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.score(t) for t in texts], columns=["n_tokens", "log_prob"])

    return docs.withColumn("likelihood", score(docs["text"])).withColumn("likelihood", F.struct(
        "likelihood.n_tokens", "likelihood.log_prob",
        F.expr("likelihood.log_prob / nullif(likelihood.n_tokens, 0)").alias("log_prob_per_token")))
