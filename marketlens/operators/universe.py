"""The tradable universe: catalogue pairs, watchlist, sectors, fallback list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.symbols import any_base, is_usdt_pair, pair_base

FALLBACK_SIZE = 15
OTHER_SECTOR = "Other"


def active_pairs(instruments: DataFrame) -> DataFrame:
    """Active USDT-quoted catalogue pairs per market, with the base parsed from
    the symbol text.  A NULL ``active`` counts as inactive."""
    return (instruments.where(F.coalesce(F.col("active"), F.lit(False)) & is_usdt_pair())
            .select("symbol", "market", pair_base().alias("base")))


def watchlist_pairs(instruments: DataFrame, sectors: DataFrame) -> DataFrame:
    """Active USDT pairs whose base is on the watchlist, with its sector.

    The sector map is a dimension with one row per asset; Spark broadcasts
    it when its size statistics fall under the broadcast threshold and
    shuffles otherwise.
    """
    return active_pairs(instruments).join(sectors.select("base", "sector"), "base", "inner") \
        .select("symbol", "market", "base", "sector")


def fallback_universe(sectors: DataFrame, size: int = FALLBACK_SIZE) -> DataFrame:
    """Stand-in universe for when the catalogue cannot be read: the ``size``
    smallest watchlist assets in code-point order, each in both markets."""
    first = sectors.select("base").distinct().orderBy("base").limit(size)
    both = F.explode(F.array(
        F.struct(F.concat("base", F.lit("/USDT")).alias("symbol"), F.lit("spot").alias("market")),
        F.struct(F.concat("base", F.lit("USDT")).alias("symbol"), F.lit("futures").alias("market"))))
    return first.select("base", both.alias("_p")).select("_p.symbol", "_p.market", "base")


def usdt_series(frame: DataFrame) -> DataFrame:
    """Rows of USDT-quoted series, with their ``base`` added."""
    return frame.where(is_usdt_pair()).withColumn("base", pair_base())


def with_sector(frame: DataFrame, sectors: DataFrame) -> DataFrame:
    """Attach ``sector`` by exact base, defaulting to Other."""
    return (frame.join(sectors.select("base", F.col("sector").alias("_sector")), "base", "left")
            .withColumn("sector", F.coalesce("_sector", F.lit(OTHER_SECTOR))).drop("_sector"))


def sector_lookup(klines: DataFrame, sectors: DataFrame, interval: str = "15m") -> DataFrame:
    """Sector of every USDT series that the feed carries at ``interval``."""
    series = klines.where(F.col("interval") == interval).select("symbol", "market").distinct()
    return with_sector(usdt_series(series), sectors).select("symbol", "market", "base", "sector")


def base_asset(klines: DataFrame, instruments: DataFrame) -> DataFrame:
    """Base parsed from every traded symbol's text, beside the catalogue's base."""
    symbols = klines.select("symbol", "market").unionByName(instruments.select("symbol", "market")).distinct()
    catalogue = instruments.select("symbol", "market", F.col("base").alias("catalogue_base"))
    return (symbols.withColumn("base", any_base())
            .join(catalogue, ["symbol", "market"], "left")
            .select("symbol", "market", "base", "catalogue_base"))


def scan_universe(instruments: DataFrame | None, sectors: DataFrame) -> DataFrame:
    """The pairs a scan visits: watchlist pairs of spot, then of futures, union
    all (an asset may be in both).  With no readable catalogue (``None``),
    the fallback list stands in, with sectors attached."""
    if instruments is None:
        return with_sector(fallback_universe(sectors), sectors).select("symbol", "market", "base", "sector")
    pairs = watchlist_pairs(instruments, sectors)
    spot = pairs.where(F.col("market") == "spot")
    other = pairs.where(F.col("market") != "spot")
    return spot.unionByName(other)
