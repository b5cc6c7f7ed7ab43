"""Symbol text: base asset, quote tests and pair names.

Spot symbols are written ``BASE/QUOTE`` and futures symbols ``BASEQUOTE``.
All tests are case-sensitive and nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE = "USDT"


def _strip_suffix(s: Column, suffix: str) -> Column:
    return F.substring(s, F.lit(1), F.length(s) - F.lit(len(suffix)))


def is_usdt_pair(symbol: str = "symbol", market: str = "market", quote: str = QUOTE) -> Column:
    """Spot pairs end with ``/USDT``; pairs of any other market end with ``USDT``."""
    s = F.col(symbol)
    return F.when(F.col(market) == "spot", s.endswith("/" + quote)).otherwise(s.endswith(quote))


def pair_base(symbol: str = "symbol", quote: str = QUOTE) -> Column:
    """Base asset of a quote pair: the text before the first ``/``, else the
    symbol without one trailing quote code."""
    s = F.col(symbol)
    return (F.when(F.instr(s, "/") > 0, F.substring_index(s, "/", 1))
            .when(s.endswith(quote), _strip_suffix(s, quote))
            .otherwise(s))


def any_base(symbol: str = "symbol", quotes: tuple[str, ...] = ("USDT", "USDC")) -> Column:
    """Base asset of any traded symbol: the text before the first ``/``;
    otherwise the symbol minus the first of ``quotes`` it ends with; else the
    symbol itself."""
    s = F.col(symbol)
    expr = F.when(F.instr(s, "/") > 0, F.substring_index(s, "/", 1))
    for q in quotes:
        expr = expr.when(s.endswith(q), _strip_suffix(s, q))
    return expr.otherwise(s)


def pair_symbol(base: str = "base", market: str = "market", quote: str = QUOTE) -> Column:
    """``BASE/USDT`` for spot, ``BASEUSDT`` for any other market."""
    b = F.col(base)
    return F.when(F.col(market) == "spot", F.concat(b, F.lit("/" + quote))).otherwise(F.concat(b, F.lit(quote)))
