"""Byte-level BPE encoding and decoding of whole texts, long ones in parallel chunks.

A text is cut into pre-tokens by a split pattern, and each pre-token is merged
by rank on its own.  Texts up to ``chunk_chars`` are encoded where they are.
A longer text is cut into overlapping chunks, which tasks pre-tokenise in
parallel.  The pattern is matched from each chunk's own start, so two neighbours
first disagree about the boundaries in their overlap and then fall into step;
the first boundary both report is where one piece ends and the next begins.
Pieces are then encoded in parallel and their ids joined in order.  Chunks that
never fall into step (one endless word) are joined into one piece.

Token ids travel as binary, each id a little-endian unsigned 32-bit integer.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tillroll.llm.tables import free_name

# Contractions, words, numbers and other signs, each with at most one leading space; then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 20_000
OVERLAP_CHARS = 400
# A match this close to a chunk's end could read on in the full text.
UNSURE_CHARS = 8


class Tokenizer:
    """A rank file and its split pattern; small enough (under 2 MB) to travel with each task."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self.rank_file = rank_file
        self.pattern = pattern

    @classmethod
    def from_file(cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Read a rank file (base64 token and rank per line) from any storage Spark reads, or a local path."""
        if "://" in path:
            content = spark.read.format("binaryFile").load(path).select("content").first()[0]
            return cls(bytes(content), pattern)
        with open(path, "rb") as file:
            return cls(file.read(), pattern)

    def encoding(self) -> tiktoken.Encoding:
        return _encoding(self.rank_file, self.pattern)


@lru_cache(maxsize=4)
def _encoding(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in rank_file.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode(docs: DataFrame, tokenizer: Tokenizer, text: str = "text", output: str = "ids",
           chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Add the token ids of ``text`` to every row, as binary.

    Null and empty texts have no ids (an empty binary).  Special tokens' strings
    are ordinary text.  All columns stay; ``output`` replaces a column of that
    name.  Rows may repeat: equal texts have equal ids.
    """
    kept = docs.drop(output)
    is_long = F.coalesce(F.length(text), F.lit(0)) > chunk_chars
    short = _encode_rows(kept.where(~is_long), tokenizer, text, output)
    long = _encode_long(kept.where(is_long), tokenizer, text, output, chunk_chars, overlap_chars)
    return short.unionByName(long)


def _encode_rows(rows: DataFrame, tokenizer: Tokenizer, text: str, output: str) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode_text = tokenizer.encoding().encode_ordinary
        for batch in batches:
            batch[output] = [
                np.array(encode_text(x), dtype="<u4").tobytes() if isinstance(x, str) else b"" for x in batch[text]
            ]
            yield batch

    return rows.mapInPandas(run, StructType([*rows.schema.fields, StructField(output, BinaryType())]))


def _encode_long(rows: DataFrame, tokenizer: Tokenizer, text: str, output: str,
                 chunk_chars: int, overlap_chars: int) -> DataFrame:
    key = free_name(rows.columns, "text_key")
    keyed = rows.withColumn(key, F.sha2(text, 256))
    texts = keyed.select(F.col(key).alias("text_key"), F.col(text).alias("text"))
    # Equal texts make equal chunks; one of each is enough.
    chunks = overlapping_chunks(texts, chunk_chars, overlap_chars).repartition("text_key", "chunk").dropDuplicates(
        ["text_key", "chunk"])
    pieces = stitch(pre_token_ends(chunks, tokenizer.pattern, overlap_chars), chunks)
    parts = _encode_rows(pieces, tokenizer, "piece", "ids").select("text_key", "chunk", F.hex("ids").alias("ids"))
    joined = parts.groupBy("text_key").agg(
        F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("parts")
    ).select(
        F.col("text_key").alias(key), F.unhex(F.array_join(F.col("parts.ids"), "")).alias(output)
    )
    return keyed.join(joined, key).select(*rows.columns, output)


def overlapping_chunks(texts: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """Cut each text (text_key, text) into rows (text_key, chunk, start, body) reaching ``overlap_chars`` into the next."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["text_key"], batch["text"], strict=True):
                starts = range(0, len(text), chunk_chars)
                yield pd.DataFrame({
                    "text_key": key, "chunk": range(len(starts)), "start": starts,
                    "body": [text[s : s + chunk_chars + overlap_chars] for s in starts],
                })

    return texts.mapInPandas(run, "text_key string, chunk long, start long, body string")


def pre_token_ends(chunks: DataFrame, pattern: str, overlap_chars: int) -> DataFrame:
    """Where pre-tokens end in the overlaps at each chunk's head and tail, as offsets in the whole text.

    Only ends after a character that isn't white space count: cutting inside
    white space would change how the pattern's look-ahead sees it.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split = regex.compile(pattern)
        for batch in batches:
            heads, tails = [], []
            for start, body in zip(batch["start"], batch["body"], strict=True):
                ends = [m.end() for m in split.finditer(body)]
                ends = [e for e in ends if e <= len(body) - UNSURE_CHARS and not body[e - 1].isspace()]
                heads.append([start + e for e in ends if e <= overlap_chars])
                tails.append([start + e for e in ends if e > len(body) - overlap_chars])
            yield batch[["text_key", "chunk", "start"]].assign(head=heads, tail=tails)

    return chunks.mapInPandas(run, "text_key string, chunk long, start long, head array<long>, tail array<long>")


def stitch(ends: DataFrame, chunks: DataFrame) -> DataFrame:
    """Pieces (text_key, chunk, piece) that cover each text once and begin and end at boundaries both neighbours saw."""
    in_text = Window.partitionBy("text_key").orderBy("chunk")
    common = F.array_min(F.array_intersect(F.lag("tail").over(in_text), F.col("head")))
    cuts = ends.withColumn("begin", F.when(F.col("chunk") == 0, F.lit(0)).otherwise(common))
    # A chunk is known to be in step only if all before it were.
    in_step = F.min(F.col("begin").isNotNull()).over(in_text)
    cuts = cuts.withColumn("begin", F.when(in_step, F.col("begin"))).select(
        "text_key", "chunk",
        F.coalesce("begin", "start").alias("from"),
        F.coalesce(F.lead("begin").over(in_text), F.lead("start").over(in_text)).alias("to"),
        F.last("begin", ignorenulls=True).over(in_text).alias("piece_begin"),
    )
    shares = chunks.join(cuts, ["text_key", "chunk"]).select(
        "text_key", "piece_begin", "chunk",
        F.expr("""substring(body, int(from - start + 1),
                  int(coalesce(to, start + length(body)) - from))""").alias("share"),
    )
    return shares.groupBy("text_key", "piece_begin").agg(
        F.array_sort(F.collect_list(F.struct("chunk", "share"))).alias("shares")
    ).select("text_key", F.col("piece_begin").alias("chunk"), F.array_join("shares.share", "").alias("piece"))


def decode(rows: DataFrame, tokenizer: Tokenizer, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """Add the raw bytes of the tokens in ``ids``, joined.

    They are bytes, not text: a token may end inside a character.  Null ids
    decode to no bytes.  An id outside the vocabulary fails the job.
    """
    kept = rows.drop(output)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decode_ids = tokenizer.encoding().decode_bytes
        for batch in batches:
            batch[output] = [decode_ids(np.frombuffer(x, dtype="<u4").tolist()) if x else b"" for x in batch[ids]]
            yield batch

    return kept.mapInPandas(run, StructType([*kept.schema.fields, StructField(output, BinaryType())]))
