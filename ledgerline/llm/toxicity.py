"""Toxicity by compression distance.

Two zstandard dictionaries end in the same common words; one begins with
excerpts that mark toxic text, the other with ordinary ones.  Every word of a
text is a window, compressed with each dictionary before a constant carrier: a
toxic word saves bytes with the toxic dictionary only.  The largest savings of
a text give its score, on a scale calibrated on labelled texts.

The classifier is fitted on a bounded sample of labelled documents; every
document is scored over its whole text.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import latest_model, map_texts

WORDS = re.compile(r"\w+").findall
GRAM = 5
THRESHOLD = 0.3
CACHE_WORDS = 100_000  # remembered words per worker; forgetting costs time only


def _grams(word: str) -> list[str]:
    padded = f"^{word}$"
    return [padded[i:i + GRAM] for i in range(max(1, len(padded) - GRAM + 1))]


def _gram_counts(texts: list[str], among: set[str] | None = None) -> Counter[str]:
    """In how many texts each part of a word occurs."""
    found: Counter[str] = Counter()
    for text in texts:
        own = {g for word in set(WORDS(text.lower())) for g in _grams(word)}
        found.update(own if among is None else own & among)
    return found


def toxic_excerpts(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Parts of words that toxic texts share and ordinary ones lack, rarest first."""
    least = max(3, len(toxic) // 60)
    bad = {g: n for g, n in _gram_counts(toxic).items() if n >= least}
    good = _gram_counts(ordinary, set(bad))
    marks = {g for g, n in bad.items() if n / len(toxic) > 8 * (good[g] + 0.3) / (len(ordinary) + 1)}
    parts: Counter[str] = Counter()
    for text in toxic:
        own = set()
        for word in set(WORDS(text.lower())):
            hits = [i for i, g in enumerate(_grams(word)) if g in marks]
            if hits:
                own.add(f" {word} "[hits[0]:hits[-1] + GRAM])
        parts.update(own)
    return [part for part, n in sorted(parts.items(), key=lambda x: (x[1], x[0])) if n >= 3]


def _compressor(content: bytes):
    data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    level = zstandard.ZstdCompressionParameters.from_level(
        3, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_dict_id=0, write_checksum=0, min_match=6,
        strategy=zstandard.STRATEGY_LAZY2, window_log=18, hash_log=17, chain_log=17, search_log=7)
    data.precompute_compress(compression_params=level)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=level).compress


class Distances:
    """Bytes that the toxic dictionary saves on each word of a text."""

    def __init__(self, toxic: bytes, ordinary: bytes, common: bytes):
        self.toxic, self.ordinary = _compressor(toxic + common), _compressor(ordinary + common)
        self.carrier = common[-240:]
        self.known: dict[str, int] = {}

    def of(self, text: str) -> list[float]:
        """The two largest savings among different words, and the mean saving."""
        found, total, words, known = set(), 0, WORDS(text.lower()), self.known
        for word in words:
            saved = known.get(word)
            if saved is None:
                # Two bytes a character, so that a match outweighs its fixed cost.
                window = f" {word} ".encode("utf-16-le", "surrogatepass") + self.carrier
                saved = len(self.ordinary(window)) - len(self.toxic(window))
                if len(word) <= 64:
                    if len(known) >= CACHE_WORDS:
                        known.clear()
                    known[word] = saved
            total += saved
            if saved > 2:
                found.add((saved, word))
        best = sorted((saved for saved, _ in found), reverse=True)[:2] + [0, 0]
        return [best[0], best[1], total / max(1, len(words))]


def _calibrate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small ridge; intercept last."""
    x, w = np.c_[x, np.ones(len(x))], np.zeros(x.shape[1] + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), x.T @ (y - p) - 0.01 * w)
    return w


def fit_toxicity(toxic: list[str], ordinary: list[str]) -> dict | None:
    """Train dictionaries and calibration; None unless both classes have texts."""
    if not toxic or not ordinary:
        return None
    seen: Counter[str] = Counter()
    for text in ordinary:
        seen.update(set(WORDS(text.lower())))
    words = [word for word, _ in sorted(seen.items(), key=lambda x: (-x[1], x[0]))]
    encode = lambda parts: " ".join(parts).encode("utf-16-le", "surrogatepass")
    bad = encode(toxic_excerpts(toxic, ordinary))
    model = {"toxic": bad, "ordinary": encode(words[2000:])[:len(bad)], "common": encode(words[:2000][::-1]).rjust(240)}
    distances = Distances(**model)
    x = np.array([distances.of(text) for text in toxic + ordinary])
    return model | {"weights": _calibrate(x, np.array([1.0] * len(toxic) + [0.0] * len(ordinary))).tolist()}


def _distances(model: dict) -> Distances:
    return Distances(**{k: v for k, v in model.items() if k != "weights"})


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of documents whose labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def labelled_sample(docs: DataFrame, labels: DataFrame, toxic: int, rows: int, longest: int) -> list[str]:
    """Texts of at most ``rows`` documents of a label, the first by hash; those over ``longest`` characters are left out."""
    chosen = labels.where((F.col("toxic") == toxic) & ~held_out()).select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(rows)
    ids = [r.doc_id for r in chosen.collect()]
    found = docs.where(F.col("doc_id").isin(ids) & (F.length("text") <= longest)).select("doc_id", "text").distinct()
    return [r.text for r in sorted(found.collect(), key=lambda r: (r.doc_id, r.text))]


def score_toxicity(docs: DataFrame, labels: DataFrame, toxic_rows: int = 1000, ordinary_rows: int = 2000,
                   longest: int = 20_000) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` of every document.

    The classifier is fitted on at most ``toxic_rows`` and ``ordinary_rows``
    labelled texts.  Without labels of both classes every score is 0.  Null and
    empty texts score as texts without a toxic word.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(fit_toxicity(labelled_sample(docs, labels, 1, toxic_rows, longest),
                                                      labelled_sample(docs, labels, 0, ordinary_rows, longest)))

    def start():
        if model.value is None:
            return lambda text: (0.0,)
        distances, weights = latest_model(_distances, model), np.array(model.value["weights"])
        return lambda text: (float(1 / (1 + np.exp(-np.clip(np.dot([*distances.of(text), 1.0], weights), -30, 30)))),)

    return map_texts(docs, "doc_id", "text", "score double", start).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def run_score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    scored = score_toxicity(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
