"""Stored news API responses: parsing, posts and per-response votes.

A response is usable when its status is 200 and its body parses as a JSON
object whose ``results`` is an array; any other response has no posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.json import whole_json
from marketlens.schemas import NEWS_BODY, NEWS_POST

FIRST_POSTS = 5


def results(body: str = "body", status: str = "status") -> Column:
    """The ``results`` array of a usable response, each post still JSON text; NULL otherwise."""
    parsed = whole_json(F.col(body), NEWS_BODY, F.lit('{"results": ["end of body"]}'))
    return F.when(F.col(status) == 200, parsed["results"])


def _post(text: Column) -> Column:
    """A post's fields, all NULL when it is not an object."""
    return F.from_json(text, NEWS_POST)


def iso_utc(col: Column) -> Column:
    """An ISO-8601 UTC text ('...Z') as a timestamp; NULL when unreadable."""
    return F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))


def posts(news: DataFrame, first: int | None = FIRST_POSTS) -> DataFrame:
    """One row per post of every usable response, at 0-based ``pos``.

    With ``first`` set, only positions below it are kept, as the sentiment
    step reads them; with ``None`` every post is kept.
    """
    arr = results()
    if first is not None:
        arr = F.slice(arr, 1, first)
    exploded = (news.select("response_id", "base", "fetched_at", F.posexplode(arr).alias("pos", "text"))
                .withColumn("p", _post(F.col("text"))))
    return exploded.select("response_id", "base", "fetched_at", F.col("pos").cast("int").alias("pos"),
                           F.col("p.id").alias("post_id"), F.col("p.kind").alias("kind"),
                           F.col("p.title").alias("title"), iso_utc(F.col("p.published_at")).alias("published_at"))


def scored_responses(news: DataFrame, first: int = FIRST_POSTS) -> DataFrame:
    """Every response with ``votes`` and ``sentiment`` from its first posts.

    ``positive`` is +1 and ``negative`` is -1, exact and case-sensitive;
    other or missing kinds are left out.  No votes gives 0.0.  The vote is
    taken per response with array functions, so nothing is exploded.
    """
    kinds = F.transform(F.slice(F.coalesce(results(), F.array()), 1, first), lambda p: _post(p)["kind"])
    pos = F.size(F.filter(kinds, lambda k: k == "positive"))
    neg = F.size(F.filter(kinds, lambda k: k == "negative"))
    scored = news.select("response_id", "base", "fetched_at", "status",
                         pos.alias("_pos"), neg.alias("_neg"))
    votes = F.col("_pos") + F.col("_neg")
    return scored.select("response_id", "base", "fetched_at", "status", votes.cast("int").alias("votes"),
                         F.when(votes > 0, (F.col("_pos") - F.col("_neg")).cast("double") / votes.cast("double"))
                         .otherwise(F.lit(0.0)).alias("sentiment"))


def unusable(news: DataFrame) -> DataFrame:
    """Responses that cannot be read: non-200, or no ``results`` array."""
    return news.where(results().isNull()).select("response_id", "base", "fetched_at", "status", "body")
