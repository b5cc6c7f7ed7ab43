"""Archive files beneath the feed: equal to SQL, in any order, with broken files set aside."""

import os

from pyspark.sql import functions as F

from marketlens.plans.archives import ARCHIVE_HISTORY_SQL, archive_history, import_archives
from marketlens.plans.common import bars
from marketlens.sources.tables import read_table
from tests.oracle import assert_matches, connect


def test_history_matches_sql(spark, sf001):
    found = assert_matches(archive_history(spark, sf001), connect(sf001), ARCHIVE_HISTORY_SQL, ["symbol", "market"])
    assert found.bars.max() == 3000 and (found.archived > 0).any() and (found.archived == 0).any()


def test_importing_again_or_in_another_order_changes_nothing(spark, data_root, scratch):
    odd = os.path.join(data_root, "odd")
    files = read_table(spark, odd, "kline_archives").where("symbol LIKE 'ZEVA%'")
    feed = bars(spark, odd).where("symbol LIKE 'ZEVA%'")
    once = import_archives(files, feed, f"{scratch}/once")
    early, late = files.where("file_id % 2 = 0"), files.where("file_id % 2 = 1")
    for part, some in ((late, feed.where("hour(ts) < 12")), (early, feed), (late, feed)):
        again = import_archives(part, some, f"{scratch}/again")
    assert once.count() == again.count() > feed.count()
    assert once.exceptAll(again.select(*once.columns)).isEmpty()
    broken = spark.read.parquet(f"{scratch}/once/broken_files")
    assert broken.count() == files.where(F.sha2("content", 256) != F.col("sha256")).count()
