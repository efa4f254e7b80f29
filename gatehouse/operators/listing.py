"""The user directory kept in page order, with an index of its text.

A directory page is a short stretch of a long sorted list, and most searches find few
accounts; yet on the plain tables a late page sorts every account and a search reads them
all.  A :class:`Listing` is written once per state of the accounts and then answers from
the few files that hold the answer.

Layout under ``folder``::

    accounts/part=<n>/   the accounts in page order, each with its ``row`` in the part
    parts/               per part, how many accounts stand before it and in it
    pieces/              where each three letters of the searched text occur, sorted by them
    counts/              how often they do
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.operators.directory import PAGE_SIZES, page_order, search_match, search_terms, searched_text

# Accounts in one part: what a page reads at most twice.
PART_ROWS = 100_000
# Letters in an indexed piece.  The searched text is never shorter, as its columns stand apart.
PIECE = 3
# Places of pieces that one task sorts, in about 150 MB.
PLACES = 2_000_000
TABLES = {
    "accounts": "id long, full_name string, email string, role string, row long, part int",
    "parts": "part int, rows long, before long",
    "pieces": "piece string, part int, row long",
    "counts": "piece string, count long",
}


def _pieces(text: Column) -> Column:
    starts = F.sequence(F.lit(1), F.length(text) - (PIECE - 1))
    return F.array_distinct(F.transform(starts, lambda start: F.substring(text, start, F.lit(PIECE))))


@dataclass(frozen=True)
class Listing:
    """A written listing."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """One of the tables in the folder."""
        return self.spark.read.schema(TABLES[name]).parquet(f"{self.folder}/{name}")

    def _accounts(self, parts: list[int]) -> DataFrame:
        return self.table("accounts").where(F.col("part").isin(parts))

    def pages(self, size: int = PAGE_SIZES[0]) -> int:
        """Number of pages of ``size`` accounts."""
        return -(-(self.table("parts").agg(F.sum("rows")).first()[0] or 0) // size)

    def page(self, page: int = 1, size: int = PAGE_SIZES[0]) -> DataFrame:
        """The accounts on a page, in order; reads only the parts that the page touches."""
        if page < 1 or size < 1:
            raise ValueError("page and size start at 1")
        first, end = (page - 1) * size, page * size
        touched = self.table("parts").where((F.col("before") < end) & (F.col("before") + F.col("rows") > first))
        parts = {row["part"]: row["before"] for row in touched.collect()}
        before = F.coalesce(F.lit(None).cast("long"), *[
            F.when(F.col("part") == part, F.lit(count)) for part, count in parts.items()])
        return (self._accounts(list(parts)).withColumn("position", before + F.col("row"))
                .where((F.col("position") >= first) & (F.col("position") < end))
                .orderBy("position").drop("part", "row", "position"))

    def search(self, text: str) -> DataFrame:
        """The accounts in which every word of ``text`` occurs, in any order.

        Whatever holds a word holds all its pieces, so the accounts listed under the rarest
        piece are all that can match; they are then compared with the whole text.  Words
        shorter than a piece are looked up in all pieces that hold them."""
        words = [word.lower() for word in search_terms(text)]
        if not words:
            return self.table("accounts").drop("part", "row")
        pieces = sorted({word[at:at + PIECE] for word in words for at in range(len(word) - PIECE + 1)})
        if pieces:
            counts = {row["piece"]: row["count"] for row in
                      self.table("counts").where(F.col("piece").isin(pieces)).collect()}
            wanted = F.col("piece") == min(pieces, key=lambda piece: counts.get(piece, 0))
        else:
            wanted = F.col("piece").contains(max(words, key=len))
        found = self.table("pieces").where(wanted).select("part", "row").distinct()
        # No more rows than the listing has parts.
        parts = [row["part"] for row in found.select("part").distinct().collect()]
        return self._accounts(parts).join(found, ["part", "row"]).where(search_match(text)).drop("part", "row")


def write_listing(accounts: DataFrame, folder: str, part_rows: int = PART_ROWS, places: int = PLACES) -> Listing:
    """Write the listing of ``accounts`` (``id``, ``full_name``, ``email``, ``role``) to the new ``folder``.

    Accounts with equal names and emails stand in the order of their ids, so however many there
    are, they are spread over parts; so are the places of a piece that most accounts hold."""
    listing = Listing(accounts.sparkSession, folder)
    order = page_order("user", True)
    parts = max(1, -(-accounts.count() // part_rows))
    (accounts.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id())
     .sortWithinPartitions("part", *order)
     # The lower 33 bits number a partition's rows.
     .withColumn("row", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
     .write.partitionBy("part").parquet(f"{folder}/accounts"))

    written = listing.table("accounts")
    # The window sees one row per part.
    (written.groupBy("part").agg(F.count("*").alias("rows"))
     .withColumn("before", F.sum("rows").over(Window.orderBy("part")) - F.col("rows"))
     .write.parquet(f"{folder}/parts"))
    # A text has no more pieces than letters.
    letters = written.agg(F.sum(F.length(searched_text()))).first()[0] or 0
    (written.select(F.explode(_pieces(searched_text())).alias("piece"), "part", "row")
     .repartitionByRange(max(1, -(-letters // places)), "piece", "part", "row").sortWithinPartitions("piece", "part", "row")
     .write.parquet(f"{folder}/pieces"))
    listing.table("pieces").groupBy("piece").count().write.parquet(f"{folder}/counts")
    return listing
