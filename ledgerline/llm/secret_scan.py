"""Secret scan: known credential formats, and strings too random to be words.

Known formats are regular expressions.  Other candidates are long runs of key
characters; a window slides over each, and its Shannon entropy, kept up by
incremental counts, is held against a limit for the run's character class.
Harmless formats on an allow-list are not reported as random strings.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import map_texts

# Kind, pattern, group whose length counts, least length; in the order used for ties.
FORMATS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
]
_HEX_RUN = re.compile(r"[0-9a-f]{32,}")
_KEYWORD = re.compile(r"passw|secret|token|api", re.I | re.A)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Character classes of a candidate, with the bits per character that 97 to 99 of 100 random windows of it exceed.
CLASSES = [(re.compile(r"[0-9]+"), 2.5), (re.compile(r"[0-9a-fA-F]+"), 2.9), (re.compile(r"[A-Za-z]+"), 3.2), (re.compile(r".+"), 3.7)]
WINDOW = 20
_FRACTION = re.compile(r"[0-9]\.$")  # before the decimals of a number
# UUIDs, and dates with times.
ALLOWED = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|\d{4}-\d\d-\d\d[-_T0-9]*")
# File paths and words joined by hyphens, underscores or capitals, if their letters follow each other as in words.
JOINED_WORDS = re.compile(r"/?([A-Za-z]+[/_-]+)*[A-Za-z]*[0-9]{0,4}")
_LETTER_PAIR = re.compile(r"(?=([A-Za-z]{2}))")
# The 240 commonest letter pairs of words in several European languages: a letter, then those that follow it.
_FOLLOWERS = (
    "abcdfghiklmnprstuvwy baeilorsu cacehiklortu daeiorsu eabcdefgilmnoprstuvwxy faefiloru gaehiloru haeiortu iabcdefglmnoprstvz jaeou kaeis ladeilostuy "
    "mabeimopu nacdefgiknostuv oabcdgiklmnoprstuvw paehiloprstu qu racdegiklmnorstuvy sacehilopstu taehilorstuy uabcdegilmnprst vaeio waeio yes ze"
)
_COMMON_PAIRS = {group[0] + other for group in _FOLLOWERS.split() for other in group[1:]}
LEAST_COMMON = 0.65  # share of common pairs: nearly all long words have more, 2 of 100 random strings do


def random_window(text: str, limit: float, width: int = WINDOW) -> bool:
    """Whether some window of ``width`` characters has more bits of entropy per character than ``limit``."""
    if math.isinf(limit):
        return False
    cost = [0.0] + [n * math.log2(n) for n in range(1, width + 2)]
    counts: dict[str, int] = {}
    total = 0.0
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += cost[n + 1] - cost[n]
        if i >= width:
            old = text[i - width]
            n = counts[old]
            counts[old] = n - 1
            total += cost[n - 1] - cost[n]
        if i >= width - 1 and math.log2(width) - total / width > limit:
            return True
    return False


def like_words(text: str) -> bool:
    """Whether ``text`` consists of joined words: most letter pairs are common, and few go from small to capital."""
    if not JOINED_WORDS.fullmatch(text):
        return False
    pairs = _LETTER_PAIR.findall(text)
    common = sum(pair.lower() in _COMMON_PAIRS and not (pair[0].islower() and pair[1].isupper()) for pair in pairs)
    return common >= LEAST_COMMON * len(pairs)


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Spans as (start, order of the kind, end), sorted; the last kind is ``entropy``."""
    spans = []
    for order, (kind, pattern, group, least) in enumerate(FORMATS):
        if kind == "assign" and not _KEYWORD.search(text) or kind == "hex" and not _HEX_RUN.search(text):
            continue
        spans += [(m.start(), order, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    known = sorted((start, end) for start, _, end in spans)
    at = 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][1] <= m.start():
            at += 1
        if at < len(known) and known[at][0] < m.end() or ALLOWED.fullmatch(m[0]) or like_words(m[0]):
            continue
        if m[0].isdigit() and _FRACTION.search(text, max(m.start() - 2, 0), m.start()):
            continue
        if random_window(m[0], next(limit for chars, limit in CLASSES if chars.fullmatch(m[0]))):
            spans.append((m.start(), len(FORMATS), m.end()))
    return sorted(spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return the id and ``secrets`` (kind, start, end in code points) of every text; none for null texts."""
    names = [kind for kind, *_ in FORMATS] + ["entropy"]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def start():
        return lambda text: (pa.scalar([{"kind": names[k], "start": s, "end": e} for s, k, e in find_secrets(text)], kind),)

    return map_texts(docs, id_col, text_col, "secrets array<struct<kind:string;start:bigint;end:bigint>>".replace(";", ","), start)


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts per known format, the digest of their spans, and all spans as text."""
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan_secrets(docs).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(shown(F.filter("secrets", lambda s: s["kind"] != "entropy")).cast("binary"), 256).alias("base_sha256"), shown(F.col("secrets")).alias("spans"))


def run_secret_report(spark: SparkSession, root: str) -> DataFrame:
    return secret_report(spark.read.parquet(f"{root}/documents.parquet"))
