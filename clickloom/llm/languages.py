"""Language of documents: first the family, then one of its languages."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.storage import written

# Closely related languages by ISO 639-1 code; any other code is a family of its own.
FAMILIES = {
    "Germanic": "en de nl af sv da no nb nn is fy lb",
    "Romance": "fr es it pt ro ca gl oc",
    "Slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "Turkic": "tr az kk uz ky tk",
    "Indo-Aryan": "hi ur bn pa gu mr ne",
    "Uralic": "fi et hu",
    "Semitic": "ar he mt am",
    "Baltic": "lt lv",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

# Size of a text's feature vector: hashed runs of one to three characters.
FEATURES = 1 << 14
_BLOCK = 1 << 18
_LETTERS = re.compile(r"[^\W\d_]+")


def features(text: str) -> np.ndarray:
    """Square roots of the shares of all runs of one to three characters, hashed.

    Letters count in lower case; whatever lies between words is one space."""
    totals = np.zeros(FEATURES, np.int64)
    for start in range(0, len(text), _BLOCK):
        words = " ".join(_LETTERS.findall(text[start : start + _BLOCK].lower()))
        codes = np.frombuffer(f" {words} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
        runs = codes
        for width in range(3):
            if width:
                runs = runs[:-1] * np.uint64(0x9E3779B1) + codes[width:]
            hashed = (runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 14)
            totals += np.bincount(hashed.view(np.int64), minlength=FEATURES)
    return np.sqrt(totals / max(totals.sum(), 1))


@F.udf(VectorUDT())
def _feature_vector(text: str) -> SparseVector:
    values = features(text)
    used = np.flatnonzero(values)
    return SparseVector(FEATURES, used, values[used])


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


class LanguageModel:
    """A linear classifier between families, and one between every two languages of a family."""

    def __init__(self, languages: list[str], families: list[str], between: np.ndarray, offsets: np.ndarray, pairs: dict):
        self.languages, self.families = languages, families
        self._between, self._offsets, self._pairs = between, offsets, pairs

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score of 0 to 1; ``und`` and 0 for a text without a letter."""
        if not self.languages or not _has_letter(text):
            return "und", 0.0
        found = features(text)
        margins = self._between @ found + self._offsets
        shares = np.exp(margins - margins.max())
        family = self.families[int(shares.argmax())]
        members = [code for code in self.languages if family_of(code) == family]
        votes = dict.fromkeys(members, 0.0)
        for first, second in combinations(members, 2):
            weights, offset = self._pairs[first, second]
            second_share = 1 / (1 + np.exp(-4 * np.clip(weights @ found + offset, -20, 20)))
            votes[second] += second_share
            votes[first] += 1 - second_share
        best = max(members, key=votes.get)
        score = shares.max() / shares.sum() * (votes[best] / (len(members) - 1) if len(members) > 1 else 1)
        return best, float(score)


def family_of(language: str) -> str:
    return _FAMILY_OF.get(language, language)


def train(labelled: DataFrame, per_language: int = 600) -> LanguageModel:
    """Learn from ``labelled`` (``text``, ``lang``), from at most ``per_language`` texts of each language.

    The texts are those with the smallest hashes, so the choice does not
    depend on how the table is split. Rows without a language or without
    text are left out."""
    usable = labelled.where("lang IS NOT NULL AND length(trim(text)) > 0").withColumn("turn", F.xxhash64("text"))
    smallest = Window.partitionBy("lang").orderBy("turn")
    turns = usable.select("lang", "turn").distinct().withColumn("place", F.row_number().over(smallest))
    limits = turns.where(F.col("place") <= per_language).groupBy("lang").agg(F.max("turn").alias("last"))
    sample = usable.join(F.broadcast(limits), "lang").where("turn <= last").dropDuplicates(["lang", "turn"])
    family = F.udf(family_of)
    chosen = written(sample.select("lang", family("lang").alias("family"), _feature_vector("text").alias("features")), "languages")
    languages = [row[0] for row in chosen.select("lang").distinct().orderBy("lang").collect()]
    families = sorted({family_of(code) for code in languages})

    def labelled_as(column: str, names: list[str]) -> DataFrame:
        index = F.array_position(F.array(*map(F.lit, names)), F.col(column)) - 1
        return chosen.where(F.col(column).isin(names)).select("features", index.cast("double").alias("label")).coalesce(1)

    between, offsets = np.zeros((max(len(families), 1), FEATURES)), np.zeros(max(len(families), 1))
    if len(families) > 1:
        model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=30, standardization=False).fit(
            labelled_as("family", families)
        )
        between, offsets = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    pairs = {}
    for first, second in combinations(languages, 2):
        if family_of(first) == family_of(second):
            model = LinearSVC(regParam=1e-4, maxIter=30, standardization=False).fit(labelled_as("lang", [first, second]))
            pairs[first, second] = model.coefficients.toArray(), model.intercept
    return LanguageModel(languages, families, between, offsets, pairs)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for the whole text of every row.

    A null text, or one without a letter, is ``und`` with score 0. Existing
    columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang", "score"])

    found = docs.select(F.struct("*").alias("row"), predict(F.col(text_col).cast("string")).alias("found"))
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name not in ("lang_pred", "score")]
    return found.select(*kept, F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
