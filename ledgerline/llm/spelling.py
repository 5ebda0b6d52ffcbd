"""Spelling variants: group words that differ by one letter, through a reduced alphabet.

Letters are hashed to a few symbols, so that the full one-edit neighbourhood of a
reduced word is small enough to write out.  Neighbourhoods are joined with the
reduced vocabulary, and what meets there is verified on the original words.
Neighbours that no word can match are dropped before the shuffle by a filter of
fixed size, which only ever lets too many through.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import key_filter, materialize, may_hold

RUNS = re.compile("[a-zÀ-ÿ]+").findall
SYMBOLS = 8
BASE = 0x9E3779B97F4A7C15  # keys are polynomials in this odd number, modulo 2^64
INVERSE = pow(BASE, -1, 1 << 64)
BLOCK = 1 << 22  # neighbours written out at once
COUNTED_AT_ONCE = 500_000  # different words counted before they are passed on


def count_words(docs: DataFrame) -> DataFrame:
    """Return ``word`` and ``n``, its occurrences in all texts: runs of Latin letters, A-Z in lower case. A null text has none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed_on():
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(RUNS(text.as_py().encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
                if len(found) >= COUNTED_AT_ONCE:
                    yield passed_on()
                    found.clear()
        yield passed_on()

    return docs.where("text is not null").select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length: their places in the list and their reduced letters, a row each."""
    lengths = np.array([len(word) for word in words])
    for length in np.unique(lengths[lengths > 0]):
        places = np.flatnonzero(lengths == length)
        step = max(1, BLOCK // (int(length) * 2 * SYMBOLS))
        for part in (places[i:i + step] for i in range(0, len(places), step)):
            letters = np.array([words[i] for i in part], f"U{length}").view(np.uint32).reshape(len(part), length)
            yield part, (letters % SYMBOLS + 1).astype(np.uint64)


def _sums(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base, and the key of every beginning of the words, from the empty one to the whole."""
    powers = np.cumprod(np.r_[np.uint64(1), np.full(letters.shape[1], BASE, np.uint64)])
    return powers, np.c_[np.zeros(len(letters), np.uint64), np.cumsum(letters * powers[:-1], axis=1, dtype=np.uint64)]


def reduced_keys(words: list[str]) -> np.ndarray:
    keys = np.zeros(len(words), np.uint64)
    for places, letters in _by_length(words):
        keys[places] = _sums(letters)[1][:, -1]
    return keys.view(np.int64)


def neighbourhoods(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of all reduced words within one edit of each word's own, itself included.

    Yields blocks of places in the list and keys.  An edit that gives the same
    reduced word as another one is written once.
    """
    for places, letters in _by_length(words):
        powers, begun = _sums(letters)
        own, length = begun[:, -1:], letters.shape[1]
        yield places, own[:, 0].view(np.int64)
        after = np.c_[letters[:, 1:], np.zeros(len(letters), np.uint64)]
        step = max(1, BLOCK // (len(places) * 2 * SYMBOLS))
        for first in range(0, length + 1, step):
            at = slice(first, min(first + step, length))
            here, power = letters[:, at], powers[at]
            left_out = begun[:, at] + (own - begun[:, first + 1:at.stop + 1]) * np.uint64(INVERSE)
            found = [(here != after[:, at], left_out)]
            for symbol in range(1, SYMBOLS + 1):
                new = np.uint64(symbol)
                found.append((here != new, own + (new - here) * power))
                found.append((here != new, begun[:, at] + new * power + (own - begun[:, at]) * np.uint64(BASE)))
                if first + step > length:
                    found.append((np.ones((len(places), 1), bool), own + new * powers[-1:]))
            for wanted, keys in found:
                rows, columns = np.nonzero(wanted)
                yield places[rows], np.ascontiguousarray(keys[rows, columns]).view(np.int64)


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of ``word`` and ``near``, one inserted, deleted or replaced letter apart, with their counts ``n`` and ``near_n``.

    ``words`` has distinct ``word`` and ``n``.
    """
    def with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(reduced_keys(batch.column(0).to_pylist()))], names=["word", "n", "key"])

    keyed = materialize(words.select("word", "n").mapInArrow(with_key, "word string, n long, key long"))
    known = words.sparkSession.sparkContext.broadcast(key_filter(keyed))

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, keys in neighbourhoods(batch.column(0).to_pylist()):
                kept = may_hold(known.value, keys)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(places[kept])), batch.column(1).take(pa.array(places[kept])), pa.array(keys[kept])],
                                                 names=["word", "n", "key"])

    vocabulary = keyed.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = keyed.select("word", "n").mapInArrow(around, "word string, n long, key long").join(vocabulary, "key")
    return met.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word to the last; each round doubles the way gone."""
    state = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = state.select(F.col("word").alias("root"), F.col("root").alias("further"))
        state = materialize(state.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if state.where("moved").isEmpty():
            return state.select("word", "root")


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Group the words of a corpus with the commoner word they are variants of.

    Words have at least ``min_letters`` letters and ``min_count`` occurrences.
    Returns a row per word: ``word``, ``form`` (its commonest near word, the
    smallest of equals, if that occurs at least ``ratio`` times as often; else
    null), ``root`` (where following forms ends; the word itself without one),
    ``n``, ``n_near`` and ``form_n``.  Tables without such words give no rows.
    """
    words = materialize(count_words(docs).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    formed = materialize(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.less")).alias("form_n")))
    return formed.join(_roots(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
