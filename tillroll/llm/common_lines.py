"""Drop lines that many documents share, such as menus, notices and licence texts.

A line's key is the line without outer ASCII white space, A-Z in lower case.  Each
document sends one 128-bit hash per different key, so a line found in a third of
all documents adds up before it is shuffled.  Lines whose key is found in too many
documents are matched by hash and listed by position per document, and the
document is put together again without them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import free_name, from_files, located, stored

LEAST_DOCUMENTS = 10
LEAST_CHARS = 1
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def line_keys(text: str | None) -> list[bytes]:
    """The key of each line, in order; a null or empty text is one empty line."""
    return [line.strip() for line in (text or "").encode("utf-8", "replace").translate(_LOWER).split(b"\n")]


def _long_enough(key: bytes, chars: int) -> bool:
    return len(key) >= chars and (chars <= 1 or len(key.decode("utf-8")) >= chars)


def drop_common_lines(docs: DataFrame, text: str = "text", output: str = "kept", least_documents: int = LEAST_DOCUMENTS,
                      least_chars: int = LEAST_CHARS) -> DataFrame:
    """Add the struct ``output``: n_lines, n_dropped and text, the lines that stay, joined by line feeds.

    Keys of at least ``least_chars`` characters found in at least
    ``least_documents`` documents lose all their lines.  Every row counts as a
    document, whatever its columns say.  A null text counts as an empty one.
    """
    place, lines, gone = (free_name([*docs.columns, output], name) for name in ("locator", "lines", "gone"))
    rows = located(from_files(docs.drop(output)), place)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            positions, digests = [], []
            for value in batch["text"]:
                keys = line_keys(value if isinstance(value, str) else None)
                at = [i for i, key in enumerate(keys) if _long_enough(key, least_chars)]
                positions.append(np.array(at, np.int32))
                digests.append([xxhash.xxh3_128_digest(keys[i]) for i in at])
            yield pd.DataFrame({"place": batch["place"], "position": positions, "line": digests})

    hashed = stored(rows.select(F.col(place).alias("place"), F.col(text).alias("text")).mapInPandas(
        run, "place string, position array<int>, line array<binary>"), "line-hashes")
    common = stored(hashed.select(F.explode(F.array_distinct("line")).alias("line")).groupBy("line").agg(
        F.count("*").alias("documents")).where(F.col("documents") >= least_documents).select("line"), "common-lines")
    found = hashed.select("place", F.inline(F.arrays_zip("position", "line"))).join(common, "line")
    dropped = found.groupBy("place").agg(F.collect_list("position").alias(gone)).withColumnRenamed("place", place)

    # Split before the join, as an expression inside the one that picks lines would split again for every line.
    split = rows.withColumn(lines, F.split(F.coalesce(F.col(text), F.lit("")), "\n"))
    joined = split.join(dropped, place, "left").withColumn(gone, F.coalesce(gone, F.array().cast("array<int>")))
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone))
    return joined.select(*(c for c in docs.columns if c != output), F.struct(
        F.size(lines).cast("long").alias("n_lines"), F.size(gone).cast("long").alias("n_dropped"),
        F.array_join(F.transform(stay, lambda i: F.get(F.col(lines), i)), "\n").alias("text")).alias(output))
