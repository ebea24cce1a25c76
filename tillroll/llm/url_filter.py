"""Allow or block URLs by rules, and by character models where no rule fits.

A rule names a host with all its subdomains and the beginning of a path; the
longest rule that fits decides.  URLs decided by rules teach two Markov models,
one of accepted and one of rejected addresses.  Each predicts a character from up
to three before it, mixing shorter and longer contexts by how much they have seen
(Witten-Bell smoothing).  An address is scored by its mean log-likelihood
difference per character.  It is blocked below a threshold that blocks only a
small share of accepted addresses kept from training.

Characters fall into 33 classes, so the models' table has at most 33^4, about 1.2
million, rows and may be broadcast.  Everything is DataFrame functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import free_name, stored

ORDER = 4
SYMBOLS = 33
# Share of accepted addresses that the threshold may block.
MOST_WRONGLY_BLOCKED = 0.02
LEAST_PER_TASK, MOST_PER_TASK = 2_000, 500_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Allow or block a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next /, ? or #, in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(_address(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to the next ? or #."""
    return F.regexp_extract(_address(url), r"^[^/?#]*([^?#]*)", 1)


def _address(url: Column) -> Column:
    at = F.instr(F.coalesce(url, F.lit("")), "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct (length, host_length, rule, verdict); null if none fits."""
    known = F.array(*(
        F.struct(
            F.lit(len(r.host + r.path)).alias("length"), F.lit(len(r.host)).alias("host_length"),
            F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"), F.lit(r.host).alias("host"),
            F.lit(r.path).alias("path"))
        for r in rules))
    return F.array_max(F.filter(known, lambda r: (
        ((host == r["host"]) | F.endswith(host, F.concat(F.lit("."), r["host"]))) & F.startswith(path, r["path"]))))


def _grams(address: Column) -> Column:
    """Each character's class with the three before it; ^ stands before the start and $ at the end."""
    folded = F.translate(address, UPPER + "123456789", LOWER + "000000000")
    folded = F.regexp_replace(folded, r"(?s)[^a-z0./-]", "_")
    signs = F.split(F.concat(F.lit("^" * (ORDER - 1)), folded, F.lit("$")), "")
    return F.transform(F.sequence(F.lit(0), F.length(folded)), lambda i: F.concat(*(F.get(signs, i + k) for k in range(ORDER))))


def log_ratios(counts: DataFrame) -> DataFrame:
    """(gram, ratio) from (gram, accepted, rejected): the log of how much likelier accepted addresses make the last character.

    Grams counted 0 times get what shorter contexts say.
    """
    level = None
    for size in range(1, ORDER + 1):
        grams = counts.groupBy(F.right("gram", F.lit(size)).alias("gram")).agg(
            F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
        # A context has at most as many rows as there are character classes.
        context = Window.partitionBy(F.left("gram", F.lit(size - 1)))
        if level is None:
            grams = grams.withColumns({"p_accepted": F.lit(1 / SYMBOLS), "p_rejected": F.lit(1 / SYMBOLS)})
        else:
            shorter = level.select(F.col("gram").alias("shorter"), "p_accepted", "p_rejected")
            grams = grams.withColumn("shorter", F.right("gram", F.lit(size - 1))).join(F.broadcast(shorter), "shorter").drop("shorter")

        def mixed(kind: str, context=context) -> Column:
            kinds, total = F.count_if(F.col(kind) > 0).over(context), F.sum(kind).over(context)
            return F.when(total > 0, (F.col(kind) + kinds * F.col(f"p_{kind}")) / (total + kinds)).otherwise(F.col(f"p_{kind}"))

        level = grams.select("gram", mixed("accepted").alias("p_accepted"), mixed("rejected").alias("p_rejected"))
    return level.select("gram", F.ln(F.col("p_accepted") / F.col("p_rejected")).alias("ratio"))


def _parts(addresses: DataFrame) -> int:
    """In how many parts to split addresses into characters: one per core if that's worth it, more if they get large.

    A file of addresses is small, but holds work for many tasks.
    """
    rows, cores = addresses.count(), addresses.sparkSession.sparkContext.defaultParallelism
    return max(1, min(cores, rows // LEAST_PER_TASK), rows // MOST_PER_TASK)


def judge(pages: DataFrame, rules: list[Rule], url: str = "url", most_wrongly_blocked: float = MOST_WRONGLY_BLOCKED) -> DataFrame:
    """Add host, path, rule, verdict and likelihood to every row.

    ``rule`` is null where the models decide; ``likelihood`` is the difference per
    character, positive for addresses like accepted ones.  A URL that is null or
    has no ``://`` has an empty host and path, and is judged as that empty address.
    Without accepted or rejected URLs to learn from, a model holds all characters
    for equally likely.  Columns of these names are replaced.
    """
    added = ["host", "path", "rule", "verdict", "likelihood"]
    kept = pages.drop(*(x for x in added if x != url))
    best, address = free_name([*kept.columns, *added], "best"), free_name([*kept.columns, *added], "address")
    parts = kept.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))}).withColumn(
        best, longest_rule(F.col("host"), F.col("path"), rules)).withColumn(address, F.concat("host", "path"))
    addresses = stored(parts.groupBy(F.col(address).alias("address")).agg(F.any_value(f"{best}.verdict").alias("verdict")), "addresses")
    addresses = addresses.repartition(_parts(addresses))
    # A fifth of the addresses that rules decide is kept for the threshold.
    kept_back = F.pmod(F.xxhash64("address"), F.lit(5)) == 0
    in_address = addresses.select("address", "verdict", kept_back.alias("kept_back"), F.explode(_grams(F.col("address"))).alias("gram"))
    learnt = ~F.col("kept_back")
    counts = in_address.groupBy("gram").agg(
        F.count_if(learnt & (F.col("verdict") == "allow")).alias("accepted"),
        F.count_if(learnt & (F.col("verdict") == "block")).alias("rejected"))
    ratios = log_ratios(stored(counts, "address-grams"))
    scores = stored(in_address.join(F.broadcast(ratios), "gram").groupBy("address", "verdict", "kept_back").agg(
        F.avg("ratio").alias("likelihood")), "address-scores")
    threshold = scores.where("kept_back and verdict = 'allow'").agg(
        F.percentile_approx("likelihood", F.lit(most_wrongly_blocked), F.lit(10_000))).first()[0]
    threshold = min(0.0, threshold or 0.0)
    judged = parts.join(scores.select(F.col("address").alias(address), "likelihood"), address)
    by_model = F.when(F.col("likelihood") < threshold, "block").otherwise("allow")
    return judged.select(
        *(c for c in kept.columns), "host", "path", F.col(f"{best}.rule").alias("rule"),
        F.coalesce(f"{best}.verdict", by_model).alias("verdict"), "likelihood")
