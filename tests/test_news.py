"""First-listing deduplication, unseen stories, the seen-story ledger and feed-to-post rules."""

import datetime as dt

from pyspark.sql import functions as F

from signalforge.operators import news
from signalforge.plans import news as news_jobs
from tests.conftest import data_dir

T0 = dt.datetime(2025, 3, 3, 14, 0)
COLS = "ticker string, poll_ts timestamp, item_pos long, uuid string, title string, providerPublishTime long, publisher string"


def _wl(spark):
    return spark.createDataFrame([("AAPL", 0), ("TSLA", 1)], "ticker string, pos int")


def test_story_under_two_tickers_goes_to_first_polled(spark):
    rows = [("TSLA", T0, 0, "u1", "t-tsla", None, None), ("AAPL", T0, 5, "u1", "t-aapl", None, None), ("MSFT", T0, 0, "u2", "x", None, None),
            ("AAPL", T0, 1, "", "empty", None, None), ("AAPL", T0, 2, None, "null", None, None), ("AAPL", T0, 3, " ", "space", None, None)]
    got = {r.uuid: (r.ticker, r.title) for r in news.dedup_news(spark.createDataFrame(rows, COLS), _wl(spark)).collect()}
    assert got == {"u1": ("AAPL", "t-aapl"), " ": ("AAPL", "space")}


def test_title_edit_keeps_first_listing(spark):
    rows = [("AAPL", T0 + dt.timedelta(hours=1), 0, "u1", "edited", None, None), ("AAPL", T0, 4, "u1", "first", None, None)]
    assert news.dedup_news(spark.createDataFrame(rows, COLS), _wl(spark)).first().title == "first"


def test_posts_share_short_ids_and_default_fields(spark):
    rows = [("AAPL", T0, 0, "abcdefgh-1", None, None, None), ("AAPL", T0, 1, "abcdefgh-2", "t", 1700000000, "wire")]
    stories = news.dedup_news(spark.createDataFrame(rows, COLS), _wl(spark)).withColumn("trend", F.lit("Trend unavailable"))
    got = {r.uuid: r for r in news.compose_post(stories).collect()}
    assert got["abcdefgh-1"].post_id == got["abcdefgh-2"].post_id == "abcdefgh"
    assert got["abcdefgh-1"].text == "$AAPL -  | Current Market Context: Trend unavailable"
    assert got["abcdefgh-1"].timestamp == int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
    assert got["abcdefgh-1"].author == "Financial Reporter" and got["abcdefgh-2"].author == "wire"


def test_unseen_stories_law(spark):
    folder = data_dir("sf0.01")
    unseen = news_jobs.unseen_stories(spark, folder)
    later = news_jobs.dedup_news(spark, folder).where(F.col("poll_ts") >= F.lit("2025-03-01 00:00:00").cast("timestamp"))
    assert unseen.exceptAll(later).count() == 0 and later.exceptAll(unseen).count() == 0


def test_ledger_merge_rerun_is_a_no_op(spark, scratch):
    folder = data_dir("sf0.01")
    first = news_jobs.seen_story_ledger_merge(spark, folder, ledger_dir=scratch)
    n = first.count()
    again = news_jobs.seen_story_ledger_merge(spark, folder, ledger_dir=scratch)
    assert again.count() == n == news_jobs.dedup_news(spark, folder).count()
    assert again.groupBy("uuid").count().where("count > 1").count() == 0


def test_feed_report_counts(spark):
    folder = data_dir("sf0.01")
    items = spark.read.parquet(f"{folder}/news_items.parquet")
    wl = spark.read.parquet(f"{folder}/watchlist.parquet")
    rep = dict(news.feed_report(items, wl).collect())
    assert rep["read"] == items.count()
    assert rep["unidentified"] == items.where("uuid IS NULL OR uuid = ''").count()


def test_listing_latency_against_brute_force(spark):
    import math

    rows = []
    for i in range(400):
        pub = ["wire", "desk", None][i % 3]
        published = 1_700_000_000 + i * 60
        polled = dt.datetime.fromtimestamp(published + (i * 37) % 900, dt.timezone.utc).replace(tzinfo=None)
        rows.append(("AAPL", polled, i, f"u{i}", "t", None if i % 50 == 0 else published, pub))
    stories = news.first_listings(spark.createDataFrame(rows, COLS).join(_wl(spark), "ticker"))
    got = {r.publisher: r for r in news.listing_latency(stories).collect()}
    for pub in ("wire", "desk", None):
        delays = sorted(int(r[1].replace(tzinfo=dt.timezone.utc).timestamp()) - r[5] for r in rows if r[6] == pub and r[5] is not None)
        g = got[pub]
        assert (g.n_stories, g.min_delay_seconds, g.max_delay_seconds) == (len(delays), delays[0], delays[-1])
        for q, v in ((0.5, g.p50_delay_seconds), (0.9, g.p90_delay_seconds)):
            k = math.ceil(q * len(delays))
            assert any(abs(i + 1 - k) <= max(1, 0.01 * len(delays)) for i, d in enumerate(delays) if d == v)


def test_feed_to_posts_publishes_and_reports(spark, scratch):
    import json

    from signalforge.sources.sinks import current_run

    folder = data_dir("sf0.01")
    posts = news_jobs.news_feed_to_posts(spark, folder, output_dir=scratch)
    run = current_run(spark, scratch)
    messages = [json.loads(r.value) for r in spark.read.text(f"{run}/post_messages").collect()]
    assert len(messages) == posts.count() and all(m["text"].startswith("$") for m in messages)
    rep = dict(spark.read.parquet(f"{run}/feed_to_posts_report").collect())
    assert rep["read"] == spark.read.parquet(f"{folder}/news_items.parquet").count()
    assert rep["duplicate"] >= 0 and rep["unidentified"] >= 0
