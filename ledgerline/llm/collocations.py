"""Collocations: phrases of two or three words that occur together more often than their parts explain.

Counting follows the vertical partitioning of large suffix trees.  The suffixes of
all phrases, cut after three words, are dealt into groups by their first word, or
by their first two where one word alone would exceed the memory budget of a
group.  Each group is sorted on its own, which lays out the leaves of its part of
the tree, and the total of the leaves below a node is the count of its phrase.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerline.llm.common import key_filter, materialize, may_hold

BUDGET = 1_000_000  # suffixes of a group, some 100 MB while they are sorted
MOST_GROUPS = 50_000  # beyond it groups outgrow the budget, and sorting them spills to disk
COUNTED_AT_ONCE = 200_000  # different suffixes counted before they are passed on
# A-Z to a-z, everything that ends a piece to a line feed, tabs to spaces
NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz\n\n\n\n\n\n\n\n\n ")


def pieces(text: str) -> Iterator[list[bytes]]:
    """The words of each stretch between punctuation marks or line ends."""
    for piece in text.encode("utf-8", "surrogatepass").translate(NORMAL).split(b"\n"):
        yield piece.split()


def _count(docs: DataFrame, items: Callable[[list[bytes]], Iterator], written: Callable[[bytes, Counter], list[list]], names: list[str]) -> DataFrame:
    """Count what ``items`` makes of every piece; ``written`` turns the counts of a language into the columns ``names`` and ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, Counter] = defaultdict(Counter)

        def passed_on():
            for lang, counts in found.items():
                *columns, n = written(lang, counts)
                yield pa.RecordBatch.from_arrays([*(pa.array(column, pa.string()) for column in columns), pa.array(n, pa.int64())], names=[*names, "n"])
            found.clear()

        for batch in batches:
            for lang, text in zip(*batch.columns, strict=True):
                lang = lang.as_py().encode()
                for words in pieces(text.as_py()):
                    found[lang].update(items(words))
                    if len(found[lang]) >= COUNTED_AT_ONCE:
                        yield from passed_on()
        yield from passed_on()

    texts = docs.where("text is not null").select(F.url_encode(F.coalesce("lang", F.lit("und"))).alias("lang"), "text")
    return texts.mapInArrow(run, f"{', '.join(f'{name} string' for name in names)}, n long")


def _suffixes(words: list[bytes]) -> Iterator[tuple[bytes, bytes, bytes]]:
    """Every suffix of at least two words, cut after the third; an empty third word ends shorter ones."""
    return zip(words, words[1:], [*words[2:], b""], strict=False)


def _changes(*columns: pa.Array) -> np.ndarray:
    """Where a row differs from the one before it; the first row does."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = False
    for column in columns:
        differs[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return differs


def _read_leaves(min_count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Totals of nodes two and three words deep from sorted leaves.

    Nodes under ``min_count`` are left out, unless they touch the end of a batch
    and may go on in the next one; the caller adds such parts up.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, third, n = batch.columns
            if not len(n):
                continue
            new_pair = _changes(pair)
            for begins, last_word in ((new_pair, None), (new_pair | _changes(third), third)):
                starts = np.flatnonzero(begins)
                totals = np.add.reduceat(n.to_numpy(), starts)
                kept = totals >= min_count
                kept[[0, -1]] = True
                at = pa.array(starts[kept])
                word = pa.nulls(len(at), pa.string()) if last_word is None else last_word.take(at)
                found = pa.RecordBatch.from_arrays([pair.take(at), word, pa.array(totals[kept])], names=["pair", "third", "n"])
                yield found if last_word is None else found.filter(pc.not_equal(word, ""))

    return run


def phrase_counts(docs: DataFrame, words: DataFrame, min_count: int) -> DataFrame:
    """Phrases of two (``third`` is null) and three words that occur ``min_count`` times or more in a language.

    ``words`` counts every single word.  Suffixes are counted before they are
    shuffled, so a common phrase takes few rows.  No phrase is commoner than its
    words: suffixes end before a word too rare for the result.  Rare words are
    told by a filter of fixed size, which lets some of them through.
    """
    spark = docs.sparkSession
    total = words.agg(F.sum("n")).first()[0] or 0
    groups = min(MOST_GROUPS, total // BUDGET + 1)
    # Fewer than four words a group can be that common.
    common = spark.sparkContext.broadcast({(r.lang.encode(), r.word.encode()) for r in words.where(F.col("n") > total / (4 * groups)).collect()})

    frequent = spark.sparkContext.broadcast(key_filter(words.where(F.col("n") >= min_count).select(F.xxhash64("word", "lang").alias("key"))))

    def written(lang: bytes, counts: Counter) -> list[list]:
        seen = list({word for suffix in counts for word in suffix})
        keys = np.array([xxh64_intdigest(lang, xxh64_intdigest(word, 42)) for word in seen], np.uint64)
        kept = {word for word, passed in zip(seen, may_hold(frequent.value, keys), strict=True) if passed}
        # The prefix that a suffix is dealt by ends at the first space: a tab after a common word extends it by the next one.
        own = {word for of, word in common.value if of == lang}
        rows = [(b"%b\n%b%b%b" % (lang, a, b"\t" if a in own else b" ", b), c if c in kept else b"", n) for (a, b, c), n in counts.items() if a in kept and b in kept]
        return list(zip(*rows, strict=True)) or [[], [], []]

    dealt = _count(docs, _suffixes, written, ["pair", "third"]).repartition(groups, F.substring_index("pair", " ", 1))
    nodes = dealt.sortWithinPartitions("pair", "third").mapInArrow(_read_leaves(min_count), "pair string, third string, n long")
    word = F.split("pair", "[\n\t ]")
    return nodes.groupBy("pair", "third").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).select(
        word[0].alias("lang"), word[1].alias("first"), word[2].alias("second"), "third", "n")


def _score(a: str, left: str, right: str) -> Column:
    """Millionths of a * a / (left * right), rounded down; decimals keep products past 64 bits exact."""
    wide = {name: f"cast({name} as decimal(15,0))" for name in (a, left, right)}
    return F.expr(f"({wide[a]} * {wide[a]} * 1000000) div ({wide[left]} * {wide[right]})")


def collocations(docs: DataFrame, min_count: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of each language by how much their parts stick together.

    Words are what spaces and tabs separate, with A-Z in lower case; phrases never
    cross punctuation or line ends.  A phrase's score is its squared count over the
    product of its two parts' counts, in millionths, at the cut where that is
    lowest.  A phrase is left out if a longer one around it has at least
    ``covered`` percent of its occurrences.  Returns ``lang``, ``rank``,
    ``phrase``, ``a`` (its count), ``l`` and ``r`` (counts of the parts), ``n`` (all
    words of the language) and ``score``.  Ties go to the commoner phrase, then to
    the smaller one.  Null texts have no words; a null language is ``und``.
    """
    words = materialize(_count(docs, iter, lambda lang, counts: [[lang] * len(counts), list(counts), list(counts.values())], ["lang", "word"]).groupBy("lang", "word").agg(F.sum("n").alias("n")))
    phrases = materialize(phrase_counts(docs, words, min_count))
    known = words.where(F.col("n") >= min_count)
    single = lambda word, count: known.select("lang", F.col("word").alias(word), F.col("n").alias(count))
    pairs = phrases.where("third is null").select("lang", "first", "second", F.col("n").alias("a"))
    triples = phrases.where("third is not null").withColumnRenamed("n", "a")
    pair = lambda one, two, count: pairs.select("lang", F.col("first").alias(one), F.col("second").alias(two), F.col("a").alias(count))

    longer = triples.select("lang", F.inline(F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))), "a")
    around = longer.groupBy("lang", "first", "second").agg(F.max("a").alias("around"))
    short = (pairs.join(around, ["lang", "first", "second"], "left").where(100 * F.coalesce("around", F.lit(0)) < covered * F.col("a"))
             .join(single("first", "l"), ["lang", "first"]).join(single("second", "r"), ["lang", "second"])
             .select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a", "l", "r", _score("a", "l", "r").alias("score")))
    cuts = (triples.join(single("first", "l1"), ["lang", "first"]).join(pair("second", "third", "r1"), ["lang", "second", "third"])
            .join(pair("first", "second", "l2"), ["lang", "first", "second"]).join(single("third", "r2"), ["lang", "third"])
            .withColumn("cut", F.least(*[F.struct(_score("a", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)])))
    long = cuts.select("lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = short.unionByName(long).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select(F.url_decode("lang").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, root: str) -> DataFrame:
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
