"""Language identification in two steps: the language family, then the language within it.

Texts become frequencies of hashed byte trigrams of their letters. Linear
support vector machines first pick the family; inside a family every two
languages have a machine of their own and the language with the most votes
wins. Closely related languages are thus told apart by weights that look at
nothing else.

Training collects at most ``per_language`` documents of each language to the
driver; prediction is a map-only pass over whole texts.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelytics.llm.quality import in_slices
from zonelytics.llm.shared import broadcast_if_small, stored

BITS = 12
UNKNOWN = "und"

#: Language families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be bg mk sr hr bs sl cs sk pl",
    "baltic": "lt lv",
    "finnic": "fi et",
    "turkic": "tr az kk uz tk ky",
    "indo-aryan": "hi ur bn mr gu pa ne si",
    "semitic": "ar he mt am",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

# ASCII bytes that are no letters become spaces; bytes of other letters stay.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


class Machine(NamedTuple):
    """A linear separator: a positive margin means ``yes``, else ``no``."""

    yes: str
    no: str
    weights: np.ndarray


class LanguageModel(NamedTuple):
    families: dict[str, list[str]]
    family: list[Machine]
    pairs: list[Machine]


def features(texts: list[str]) -> np.ndarray:
    """Square roots of hashed trigram shares (unit length), and a constant."""
    parts = [b"  " + b" ".join(t.lower().encode().translate(LETTERS).split()) + b" " for t in texts]
    data = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint32)
    code = (data[:-2] | data[1:-1] << 8 | data[2:] << 16) * np.uint32(2654435761) >> np.uint32(32 - BITS)
    owner = np.repeat(np.arange(len(texts)) << BITS, [len(p) for p in parts])[:-2]
    counts = np.bincount(owner + code, minlength=len(texts) << BITS).reshape(len(texts), -1).astype(np.float32)
    shares = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    return np.hstack([shares, np.ones((len(texts), 1), np.float32)])


def separate(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 15) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge) by dual coordinate descent; y is 1 or -1."""
    share = np.where(y > 0, (y > 0).mean(), (y < 0).mean())
    slack = share / cost  # the smaller class counts as much as the larger one
    norm = (x * x).sum(axis=1) + slack
    weights, alpha = np.zeros(x.shape[1], np.float32), np.zeros(len(x))
    rng = np.random.default_rng(0)
    for _ in range(rounds):
        for i in rng.permutation(len(x)):
            step = (1 - y[i] * (x[i] @ weights) - slack[i] * alpha[i]) / norm[i]
            new = max(0.0, alpha[i] + step)
            if new != alpha[i]:
                weights += np.float32((new - alpha[i]) * y[i]) * x[i]
                alpha[i] = new
    return weights


def train(texts: list[str], langs: list[str]) -> LanguageModel:
    x, lang = features(texts), np.array(langs, object)
    family = np.array([FAMILY_OF.get(code, code) for code in langs], object)
    members = {f: sorted(set(lang[family == f])) for f in sorted(set(family))}
    by_family = [Machine(f, "", separate(x, np.where(family == f, 1, -1))) for f in members if len(members) > 1]
    pairs = []
    for codes in members.values():
        for a, b in combinations(codes, 2):
            own = (lang == a) | (lang == b)
            pairs.append(Machine(a, b, separate(x[own], np.where(lang[own] == a, 1, -1))))
    return LanguageModel(members, by_family, pairs)


def _likely(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-3 * margin))


def predict(texts: list[str], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Language and confidence (0 to 1) of every text."""
    x = features(texts)
    names = list(model.families)
    if model.family:
        margins = np.stack([x @ m.weights for m in model.family], axis=1)
        chosen, score = margins.argmax(axis=1), _likely(margins.max(axis=1))
    else:
        chosen, score = np.zeros(len(texts), int), np.ones(len(texts))
    found = np.full(len(texts), UNKNOWN, object)
    for k, family in enumerate(names):
        own, codes = np.flatnonzero(chosen == k), model.families[family]
        votes, trust = np.zeros((len(own), len(codes))), np.ones((len(own), len(codes)))
        for m in (m for m in model.pairs if m.yes in codes):
            p = _likely(x[own] @ m.weights)
            for code, q in ((m.yes, p), (m.no, 1 - p)):
                votes[:, codes.index(code)] += (q >= 0.5) + q / len(codes) / 2
                trust[:, codes.index(code)] = np.minimum(trust[:, codes.index(code)], q)
        best = votes.argmax(axis=1)
        found[own] = np.array(codes, object)[best]
        score[own] *= trust[np.arange(len(own)), best]
    for i, t in enumerate(texts):
        if not any(map(str.isalpha, t)):
            found[i], score[i] = UNKNOWN, 0.0
    return found.tolist(), score


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 700) -> LanguageModel:
    """Train on up to ``per_language`` documents of each language, drawn by a hash of their key.

    Rows with a null text, language or key are left out; rows that share key and
    language count as one. Without any row every text is ``und``.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(key).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(key).alias("_key"), F.col(lang).alias("_lang"), F.col(text).alias("_text"))
    # A language's keys are thinned by their hash to about twice the number wanted before they are ranked in one task.
    place = F.xxhash64("_key")
    keys = known.groupBy("_lang").agg(F.approx_count_distinct("_key").alias("_keys"))
    few = known.select("_key", "_lang").join(broadcast_if_small(stored(keys, "language-sizes")), "_lang").where(
        (place / 2.0**64 + 0.5) * F.col("_keys") <= 2 * per_language + 100).select("_key", "_lang").distinct()
    drawn = few.withColumn("_n", F.row_number().over(Window.partitionBy("_lang").orderBy(place, "_key")))
    chosen = drawn.where(F.col("_n") <= per_language).select("_key", "_lang")
    rows = known.join(F.broadcast(chosen), ["_key", "_lang"]).groupBy("_key", "_lang").agg(F.min("_text").alias("_text")).toPandas()
    rows = rows.sort_values(["_key", "_text"], ignore_index=True)
    return train(rows["_text"].tolist(), rows["_lang"].tolist()) if len(rows) else LanguageModel({}, [], [])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``; texts that are null or have no letter are ``und``, 0."""

    @F.pandas_udf("lang string, score double")
    def tell(column: pd.Series) -> pd.DataFrame:
        found, scores = [], []
        for part in in_slices(column.fillna("").tolist()):
            lang, score = predict(part, model) if model.families else ([UNKNOWN] * len(part), np.zeros(len(part)))
            found += lang
            scores += score.tolist()
        return pd.DataFrame({"lang": pd.Series(found, dtype=object), "score": pd.Series(scores, dtype=float)})

    return docs.withColumn("_told", tell(F.col(text))).withColumns(
        {"lang_pred": F.col("_told.lang"), "lang_score": F.col("_told.score")}).drop("_told")
