"""Language identification with error-correcting output codes over character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.ngrams import Bags, average
from starhouse.llm.shared import held_out

SIZES, BITS = (2, 3), 16
#: Documents per language that the classifiers are fitted on, about; twice as many over all is the most.
SAMPLE = 500
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


def codewords(classes: int, seed: int = 0) -> np.ndarray:
    """One row of +1 and -1 per class, chosen so that the closest two rows differ in as many bits as possible.

    For up to five classes all splits into two groups are used; beyond that,
    the best of many random codes of 10 log2(classes) bits.
    """
    if classes <= 1:
        return np.ones((classes, 1))
    if classes <= 5:
        splits = np.arange(1, 1 << (classes - 1))
        return np.where(splits >> np.arange(classes)[:, None] & 1, 1.0, -1.0)
    rng, width = np.random.default_rng(seed), int(np.ceil(10 * np.log2(classes)))
    def closest(code: np.ndarray) -> float:
        return -(code @ code.T - 2 * width * np.eye(classes)).max()
    return max((rng.choice([-1.0, 1.0], (classes, width)) for _ in range(200)), key=closest)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weight: np.ndarray
    bias: np.ndarray
    margin: float

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """lang_pred, score and ambiguous per text.

        Every bit's classifier gives a margin; the codeword with the smallest
        logistic loss over all bits wins. The score is the softmax of the
        negative losses, and a lead below `margin` is flagged as ambiguous.
        A text that is null or has no letter is `und` with score 0.
        """
        known = np.array([isinstance(t, str) and _LETTER.search(t) is not None for t in texts], dtype=bool)
        if not self.languages:
            known[:] = False
        out = pd.DataFrame({"lang_pred": UNKNOWN, "score": np.zeros(len(texts)), "ambiguous": ~known})
        if known.any():
            margins = average(texts[known].tolist(), self.weight, SIZES) + self.bias
            loss = np.stack([np.logaddexp(0, -margins * word).sum(axis=1) for word in self.code], axis=1)
            share = np.exp(loss.min(axis=1, keepdims=True) - loss)
            share /= share.sum(axis=1, keepdims=True)
            best = np.sort(share, axis=1)
            out.loc[known, "lang_pred"] = np.array(self.languages, dtype=object)[share.argmax(axis=1)]
            out.loc[known, "score"] = best[:, -1]
            out.loc[known, "ambiguous"] = best[:, -1] - (best[:, -2] if best.shape[1] > 1 else 0) < self.margin
        return out


def train(texts: list[str | None], langs: list[str], steps: int = 60, rate: float = 4.0, momentum: float = 0.9,
          margin: float = 0.2) -> LanguageModel:
    """Fit one logistic classifier per codeword bit on the same n-gram averages, languages weighing the same."""
    languages = sorted(set(langs))
    code = codewords(len(languages))
    weight, bias = np.zeros((code.shape[1], 1 << BITS), dtype=np.float32), np.zeros(code.shape[1])
    if len(languages) < 2:
        return LanguageModel(languages, code, weight, bias, margin)
    which = np.searchsorted(languages, langs)
    target = code[which]
    share = (1 / np.bincount(which)[which] / len(languages))[:, None]
    bags = Bags(texts, SIZES, BITS)
    scale = 1 / np.sqrt(np.mean(np.add.reduceat(bags.share**2, bags.rows)))
    w, speed_w, speed_b = np.zeros((len(bags.features), code.shape[1])), 0.0, 0.0
    for _ in range(steps):
        margins = bags.times(w) * scale + bias
        error = -target * share / (1 + np.exp(np.clip(target * margins, -50, 50)))
        speed_w = momentum * speed_w - rate * bags.transposed_times(error) * scale
        speed_b = momentum * speed_b - rate * error.sum(axis=0)
        w, bias = w + speed_w, bias + speed_b
    weight[:, bags.features] = (w * scale).T
    return LanguageModel(languages, code, weight, bias, margin)


def fit(docs: DataFrame, folds: int = 4, fold: int = 2, sample: int = SAMPLE) -> LanguageModel:
    """Train on a random sample of each language's documents that are not held out.

    Null languages are skipped. Only the sampled texts reach the driver.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(folds, fold))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    # A language's share is drawn by a hash of the id, so no language is gathered or sorted as a whole.
    draw = F.conv(F.substring(F.sha2(F.col("doc_id").cast("string"), 256), 1, 12), 16, 10).cast("double") / float(1 << 48)
    wanted = F.lit(False)
    for lang, n in counts.items():
        wanted = wanted | ((F.col("lang") == lang) & (draw < min(1.0, sample / n)))
    found = usable.where(wanted).orderBy(draw, "doc_id").limit(2 * sample * max(1, len(counts))).select("lang", "text").toPandas()
    return train(found["text"].tolist(), found["lang"].tolist())


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` with a struct column `language` (lang_pred, score, ambiguous). A column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts.reset_index(drop=True))

    return docs.withColumn("language", predict(docs["text"]))
