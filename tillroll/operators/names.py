"""Known names that were most likely meant by misspelt ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import normalize_description
from tillroll.operators.cleaning import distinct_lines

MOST_MISTAKES = 2


def _cuts(size: Column, mistakes: int) -> list[tuple[Column, Column]]:
    """Where the pieces of a name of that size start and end: one piece more than mistakes are allowed."""
    at = [F.floor(size * k / (mistakes + 1)).cast("int") for k in range(mistakes + 2)]
    return list(zip(at, at[1:]))


def _piece(name: Column, size: Column, start: Column, end: Column, at: Column) -> Column:
    return F.struct(size.alias("Size"), start.alias("Place"), F.substring(name, at + 1, end - start).alias("Piece"))


def _pieces(name: Column, mistakes: int) -> Column:
    """A known name's pieces with their places and the name's length."""
    size = F.length(name)
    return F.array(*(_piece(name, size, start, end, start) for start, end in _cuts(size, mistakes)))


def _possible_pieces(name: Column, mistakes: int) -> Column:
    """All pieces that a known name at most ``mistakes`` away could share with ``name``."""
    def shifted(size: Column, start: Column, end: Column) -> Column:
        places = F.sequence(F.greatest(start - mistakes, F.lit(0)), start + mistakes)
        return F.transform(places, lambda at: _piece(name, size, start, end, at))

    sizes = F.filter(F.sequence(F.length(name) - mistakes, F.length(name) + mistakes), lambda size: size > 0)
    return F.array_distinct(F.flatten(F.transform(
        sizes, lambda size: F.flatten(F.array(*(shifted(size, start, end) for start, end in _cuts(size, mistakes)))))))


def nearest_names(names: DataFrame, known: DataFrame, mistakes: int = MOST_MISTAKES) -> DataFrame:
    """(ColumnName, Name, LikelyName, Distance) for names with a known one near enough; both inputs hold (ColumnName, Name).

    Near means at most ``mistakes`` characters to insert, delete or replace, and at
    most a third of the name's length.  A known name cut into one piece more than
    that keeps a piece whole, so only names that share a piece at about the same place
    are compared.
    """
    blocks = known.select("ColumnName", F.col("Name").alias("Known"), F.inline(_pieces(F.col("Name"), mistakes)))
    asked = names.select("ColumnName", "Name", F.inline(_possible_pieces(F.col("Name"), mistakes)))
    pairs = asked.join(blocks, ["ColumnName", "Size", "Place", "Piece"]).select("ColumnName", "Name", "Known").distinct()
    near = pairs.withColumn("Distance", F.levenshtein("Name", "Known", mistakes)).where(
        (F.col("Distance") >= 0) & (F.col("Distance") * 3 <= F.length("Name")))
    return near.groupBy("ColumnName", "Name").agg(F.min(F.struct("Distance", "Known")).alias("Best")).select(
        "ColumnName", "Name", F.col("Best.Known").alias("LikelyName"), F.col("Best.Distance").alias("Distance"))


def misspelt_names(lines: DataFrame, countries: DataFrame, catalogue: DataFrame, mistakes: int = MOST_MISTAKES) -> DataFrame:
    """Country names and descriptions of ``lines`` that nobody knows, with the known name most likely meant.

    Known are the countries of ``countries`` and the descriptions of ``catalogue``.
    """
    def names(table: DataFrame, *columns: str) -> DataFrame:
        both = F.array(*(F.struct(F.lit(c).alias("ColumnName"), normalize_description(c).alias("Name")) for c in columns))
        return table.select(F.inline(both)).where("Name is not null")

    known = names(countries, "Country").unionByName(names(catalogue, "Description")).distinct()
    typed = names(distinct_lines(lines), "Country", "Description").groupBy("ColumnName", "Name").agg(F.count("*").alias("Lines"))
    unknown = typed.join(known, ["ColumnName", "Name"], "left_anti")
    likely = nearest_names(unknown.select("ColumnName", "Name"), known, mistakes)
    return unknown.join(likely, ["ColumnName", "Name"], "left").select("ColumnName", "Name", "Lines", "LikelyName", "Distance")
