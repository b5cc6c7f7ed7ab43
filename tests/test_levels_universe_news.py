"""Level, profile, universe and news jobs against their DuckDB statements at sf0.01."""

import pytest

from marketlens.plans import levels, news, universe
from tests.oracle import assert_matches, connect

CASES = [
    (levels.support_levels_by_series, levels.SUPPORT_LEVELS_SQL, ["symbol", "market"]),
    (levels.resistance_levels_by_series, levels.RESISTANCE_LEVELS_SQL, ["symbol", "market"]),
    (levels.levels_asof_by_bar, levels.LEVELS_ASOF_SQL, ["symbol", "market", "ts"]),
    (levels.near_level_by_series, levels.NEAR_LEVEL_SQL, ["symbol", "market"]),
    (levels.volume_profile_by_series, levels.VOLUME_PROFILE_SQL, ["symbol", "market", "price_bin"]),
    (levels.point_of_control_by_series, levels.POINT_OF_CONTROL_SQL, ["symbol", "market"]),
    (levels.rolling_point_of_control_by_bar, levels.ROLLING_POINT_OF_CONTROL_SQL, ["symbol", "market", "ts"]),
    (universe.active_pair_list, universe.ACTIVE_PAIRS_SQL, ["symbol"]),
    (universe.watchlist_pair_list, universe.WATCHLIST_PAIRS_SQL, ["symbol"]),
    (universe.fallback_pair_list, universe.FALLBACK_UNIVERSE_SQL, ["symbol", "market"]),
    (universe.sector_by_series, universe.SECTOR_LOOKUP_SQL, ["symbol", "market"]),
    (universe.base_asset_by_symbol, universe.BASE_ASSET_SQL, ["symbol", "market"]),
    (news.news_post_rows, news.NEWS_POSTS_SQL, ["response_id", "pos"]),
    (news.news_sentiment_by_asset, news.NEWS_SENTIMENT_SQL, ["base"]),
    (news.sentiment_asof_by_bar, news.SENTIMENT_ASOF_SQL, ["symbol", "market", "ts"]),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def where(request, data_root):
    import os
    path = os.path.join(data_root, request.param)
    return path, connect(path)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, where, job, sql, key):
    path, con = where
    assert_matches(job(spark, path), con, sql, key)
