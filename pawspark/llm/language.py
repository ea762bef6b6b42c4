"""Language identification with error-correcting output codes.

Each language has a codeword of +1/-1 bits.  One binary classifier per bit, a
ridge regression over hashed byte n-grams, predicts that bit for a text; the
language whose codeword costs the least weighted loss wins, so a few wrong bits
are corrected.  Bits weigh as much as their classifier was right on rows left
out of its own training.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawspark.llm.expressions import free_name

from pawspark.operators.ordering import top_k_per_group

SAMPLE_ROWS = 1600      # labelled rows that a model is fitted on, shared by the languages
FEATURES = 4096
RIDGE = 0.01
AMBIGUOUS_MARGIN = 0.02  # of the largest possible loss
UNKNOWN = "und"
_LETTERS_ONLY = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
_PIECE = 1 << 20


def ngram_features(text: str | None) -> np.ndarray:
    """Length-normalised counts of hashed 2- and 3-byte sequences of the whole text."""
    data = (text or "").lower().encode("utf-8", "replace").translate(_LETTERS_ONLY)
    counts = np.zeros(FEATURES)
    for at in range(0, len(data), _PIECE):  # pieces overlap by the two bytes that a 3-gram needs
        a = np.frombuffer(data[at:at + _PIECE + 2], np.uint8).astype(np.uint32)
        pairs = a[:-1] << 8 | a[1:]
        for grams in (pairs[:_PIECE] + 1, (pairs[:-1] << 8 | a[2:]) + (1 << 25)):
            counts += np.bincount((grams * np.uint32(2654435761)) >> 20, minlength=FEATURES)
    counts = np.sqrt(counts)
    return (counts / max(np.linalg.norm(counts), 1e-9)).astype(np.float32)


def codewords(n: int, seed: int = 11) -> np.ndarray:
    """(n, bits) codewords: every way to part few languages in two, else random parts."""
    if n <= 6:
        rows = [c for c in product((1, -1), repeat=n - 1) if -1 in c] or [()]
        return np.array([(1, *c) for c in rows], float).T
    rng = np.random.default_rng(seed)
    half = np.where(np.arange(n) % 2, 1.0, -1.0)
    return np.stack([rng.permutation(half) for _ in range(12 * int(np.ceil(np.log2(n))))], axis=1)


class CodeModel:
    """Bit classifiers, bit weights and the languages' codewords."""

    def __init__(self, features: np.ndarray, labels: list[str]):
        self.languages = sorted(set(labels))
        self.codes = codewords(len(self.languages))
        wanted = self.codes[[self.languages.index(x) for x in labels]]
        x = features
        inverse = np.linalg.inv((x @ x.T).astype(np.float64) + RIDGE * len(x) / 100 * np.eye(len(x)))
        alpha = inverse @ wanted
        self.weights = x.T @ alpha.astype(np.float32)
        left_out = wanted - alpha / np.diag(inverse)[:, None]
        self.trust = np.clip((left_out * wanted > 0).mean(axis=0), 0.01, 1)

    def decode(self, features: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score (0 to 1) and whether two languages are about as near."""
        bits = features @ self.weights
        loss = np.maximum(0, 1 - bits[:, None, :] * self.codes[None]) @ self.trust
        ordered = np.sort(loss, axis=1)
        best = loss.argmin(axis=1)
        share = np.exp(ordered[:, :1] - loss)
        second = ordered[:, 1] if loss.shape[1] > 1 else ordered[:, 0] + np.inf
        close = second - ordered[:, 0] < AMBIGUOUS_MARGIN * 2 * self.trust.sum()
        return [self.languages[i] for i in best], 1 / share.sum(axis=1), close


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
        sample_rows: int = SAMPLE_ROWS) -> CodeModel | None:
    """Fit on at most ``sample_rows`` rows, as many of each language as there are.

    Which rows is decided by a hash of the key.  Returns None without labels.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(key).isNotNull() & F.col(text).isNotNull())
    names = rows.select(lang).distinct().count()
    if not names:
        return None
    chosen = top_k_per_group(rows.select(F.col(key).alias("k"), F.col(lang).alias("l")), ["l"],
                             [F.xxhash64(F.col("k").cast("string")), F.col("k")],
                             max(1, sample_rows // names)).select("k").distinct()
    vectors = F.pandas_udf(lambda t: pd.Series([ngram_features(x).tobytes() for x in t]), "binary")
    # The sample has at most sample_rows keys, so it may be broadcast.
    found = (rows.join(F.broadcast(chosen), F.col(key) == F.col("k"))
             .select(F.col(lang).alias("l"), vectors(text).alias("x")).toPandas())
    features = np.frombuffer(b"".join(found.pop("x")), np.float32).reshape(-1, FEATURES)
    return CodeModel(features, found["l"].tolist())


def predict(model: CodeModel | None, text: str) -> Column:
    """Struct (lang_pred, score, ambiguous) for a text column.

    A text without any letter, NULL included, is ``und`` with score 0.
    """
    kind = "lang_pred string, score double, ambiguous boolean"
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                       F.lit(False).alias("ambiguous"))
    if model is None:
        return unknown

    def batch(texts: pd.Series) -> pd.DataFrame:
        parts = []
        for at in range(0, len(texts), 256):
            features = np.stack([ngram_features(t) for t in texts.iloc[at:at + 256]])
            parts.append(pd.DataFrame(dict(zip(("lang_pred", "score", "ambiguous"),
                                               model.decode(features)))))
        return pd.concat(parts, ignore_index=True)

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = F.pandas_udf(batch, kind)(text)
    return F.when(has_letter, found).otherwise(unknown)


def held_out(key: str) -> Column:
    """A fixed quarter of the documents, by a checksum of their key, never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def keep_identified(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    lang: str = "lang") -> DataFrame:
    """Documents whose language could be told; those without letters or between languages go."""
    model = fit(docs.where(~held_out(key)), key, text, lang)
    found = free_name(docs, "_language")
    judged = docs.withColumn(found, predict(model, text))
    return (judged.where((F.col(f"{found}.lang_pred") != UNKNOWN) & ~F.col(f"{found}.ambiguous"))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its predicted language and how sure the prediction is."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(docs.where(~held_out("doc_id")))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), predict(model, "text").alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score", "p.ambiguous"))
