"""Byte-level BPE encoding in linear time, and decoding.

A vocabulary of ranked byte strings is a trie over bytes mapped to Latin-1
characters.  A piece of text is encoded from the left by its longest matching
tokens.  A token may follow another only if merging the two strings together
gives back exactly these two tokens; otherwise a shorter match is tried, then
the step before is taken back.  The result equals that of merging by rank.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import latest_model, map_texts

# The split pattern that the rank files are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"
CACHE_ENTRIES = 250_000  # remembered pieces and token pairs per worker; forgetting costs time only


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, map(bytes.strip, lines)))}


class Pieces(dict):
    """Token ids of pieces seen before, packed as 32-bit integers; a new piece is encoded when it is looked up."""

    def __init__(self, encode: Callable[[bytes], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encode(piece.encode()), np.int32).tobytes()
        if len(piece) <= 64:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[piece] = ids
        return ids


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(PATTERN).findall
        self.pieces = Pieces(self.encode_piece)
        self.pairs: dict[int, bool] = {}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.reach = max(self.sizes.values())
        # The longest token that is a proper prefix of each token; -1 if none.
        self.shorter = {rank: next((ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ranks), -1) for token, rank in ranks.items()}
        self.trie = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.trie.add_word(token.decode("latin-1"), rank)
        self.trie.make_automaton()
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("the vocabulary lacks a byte")

    def merge(self, data: bytes) -> list[int]:
        """Merge by rank, the definition of BPE; used on short strings only."""
        rank_of, never = self.ranks.get, math.inf
        parts = [data[i:i + 1] for i in range(len(data))]
        joined = [rank_of(data[i:i + 2], never) for i in range(len(data) - 1)]
        while joined and (least := min(joined)) < never:
            at = joined.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            for i in range(max(at - 1, 0), min(at + 1, len(joined))):
                joined[i] = rank_of(parts[i] + parts[i + 1], never)
        return [self.ranks[part] for part in parts]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined strings leaves exactly these tokens; a negative ``left`` stands for the start."""
        if len(self.pairs) >= CACHE_ENTRIES:
            self.pairs.clear()
        tokens = [left, right] if left >= 0 else [right]
        fits = self.pairs[left << 32 | right] = self.merge(b"".join(map(self.tokens.__getitem__, tokens))) == tokens
        return fits

    def encode_piece(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        sizes, shorter, known = self.sizes, self.shorter, self.pairs.get
        chars, matches, size, reach = data.decode("latin-1"), self.trie.iter_long, len(data), self.reach
        result: list[int] = []
        dead = bytearray(size + 1)  # places from which no valid rest was found
        at, last = 0, -1
        _, token = next(matches(chars[:reach]))  # every byte is a token, so the longest match begins right here
        while at < size:
            while token >= 0:
                end = at + sizes[token]
                if not dead[end]:
                    fits = known(last << 32 | token)
                    if fits or fits is None and self.compatible(last, token):
                        break
                token = shorter[token]
            if token >= 0:
                result.append(token)
                at, last = end, token
                if at < size:
                    _, token = next(matches(chars[at:at + reach]))
            elif result:
                # Take the last step back and go on with a shorter token there.
                dead[at] = 1
                at -= sizes[last]
                token = shorter[result.pop()]
                last = result[-1] if result else -1
            else:
                raise ValueError("no merges of the vocabulary give this text")
        return result

    def ids(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, self.split(text))), np.int32)

    def encode(self, text: str) -> list[int]:
        return self.ids(text).tolist()


def decoder(ranks: dict[bytes, int]) -> Callable[[list[int]], bytes]:
    """A function from token ids to the bytes they stand for."""
    token = {rank: token for token, rank in ranks.items()}.__getitem__
    return lambda ids: b"".join(map(token, ids))


@lru_cache(maxsize=1)  # workers outlive jobs: keep the latest only
def _decoder(ranks) -> Callable[[list[int]], bytes]:
    return decoder(ranks.value)


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return the id and ``tokens`` (array of ids) of every whole text; null gives no tokens.

    The vocabulary is read on the driver and broadcast: its size is that of the file.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def start():
        ids = latest_model(ByteBpe, ranks).ids
        return lambda text: (ids(text),)

    return map_texts(docs, id_col, text_col, "tokens array<int>", start)


def decode_tokens(encoded: DataFrame, ranks_path: str, tokens_col: str = "tokens") -> DataFrame:
    """Add ``decoded`` (binary): the bytes that the token ids stand for; null ids give null."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        decode = _decoder(ranks)
        return pa.array([decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in column], pa.binary())

    return encoded.withColumn("decoded", decoded(F.col(tokens_col)))


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes, to compare runs and prove the round trip."""
    coded = decode_tokens(encode_texts(docs, ranks_path), ranks_path)
    return coded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("tokens", ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def run_token_digests(spark: SparkSession, root: str) -> DataFrame:
    return token_digests(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL))
