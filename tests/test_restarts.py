"""Batch merges and streams give the whole-table answer however the input is split or replayed."""

import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from homescope import jobs
from homescope.plans import places as L
from homescope.plans import recommend as R
from homescope.sources.tables import Tables
from homescope.streaming import listings as SL
from homescope.streaming import requests as SR
from homescope.streaming.start import appended


def _rows(df, key):
    return sorted((tuple(r) for r in df.orderBy(key).collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def _split(df, parts):
    h = F.pmod(F.xxhash64("listing_id"), F.lit(parts))
    return [df.where(h == i) for i in range(parts)]


def _write_parts(folder, name, parts):
    """Lay a table out as a folder of files arriving one after another."""
    path = os.path.join(folder, f"{name}.parquet")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(path)
    return path


def _run_listings(spark, base, root, files_per_batch=1):
    SL.start_current_listings_stream(Tables(spark, base).stream("listing", files_per_batch),
                                     root).awaitTermination()


def test_feed_files_in_any_order_and_repeated(spark, odd_dir):
    listing = Tables(spark, odd_dir)["listing"]
    # Files split by scrape month, so re-scrapes of one listing land in different files.
    month = F.month("scraped_at")
    files = [listing.where(month == m) for m in range(1, 13)]
    for feed in (files, files[::-1] + files[:1]):
        base, root = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="stream-")
        _write_parts(base, "listing", feed)
        _run_listings(spark, base, root, 4)
        assert (_rows(SL.current_listings_results(spark, root), "listing_id")
                == _rows(L.current_listings(listing), "listing_id"))


def test_uncommitted_files_are_ignored(spark, odd_dir):
    listing = Tables(spark, odd_dir)["listing"]
    first, second = _split(listing, 2)
    base, root = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="stream-")
    _write_parts(base, "listing", [first])
    _run_listings(spark, base, root)
    # What a batch leaves that stopped after writing files but before committing them.
    left = tempfile.mkdtemp(prefix="left-") + "/rows"
    second.select(*L.LISTING_COLUMNS).coalesce(1).write.parquet(left)
    shutil.copy(glob.glob(f"{left}/*.parquet")[0], f"{root}/rows")
    assert (_rows(SL.current_listings_results(spark, root), "listing_id")
            == _rows(L.current_listings(first), "listing_id"))


def test_replayed_batch_is_not_doubled(spark, odd_dir):
    listing = Tables(spark, odd_dir)["listing"]
    parts = _split(listing, 3)
    base, root = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="stream-")
    _write_parts(base, "listing", parts[:2])
    _run_listings(spark, base, root)
    rows = appended(spark, root).count()
    # A stop between the table's commit and the checkpoint's: the last batch runs again.
    for name in ("1", ".1.crc"):
        os.remove(f"{root}/checkpoint/commits/{name}")
    _run_listings(spark, base, root)
    assert appended(spark, root).count() == rows
    _write_parts(base, "listing", parts[2:])
    _run_listings(spark, base, root)
    assert appended(spark, root).count() == listing.count()
    assert (_rows(SL.current_listings_results(spark, root), "listing_id")
            == _rows(L.current_listings(listing), "listing_id"))


def test_listing_stream_resumes_after_stop(spark, odd_dir):
    listing = Tables(spark, odd_dir)["listing"]
    base = tempfile.mkdtemp(prefix="feed-")
    root = tempfile.mkdtemp(prefix="stream-")
    first, second = _split(listing, 2)
    _write_parts(base, "listing", [first])
    SL.start_current_listings_stream(Tables(spark, base).stream("listing", 1), root).awaitTermination()
    _write_parts(base, "listing", [second, first.limit(50)])
    SL.start_current_listings_stream(Tables(spark, base).stream("listing", 1), root).awaitTermination()
    assert (_rows(SL.current_listings_results(spark, root), "listing_id")
            == _rows(L.current_listings(listing), "listing_id"))


def test_request_stream_resumes_and_ignores_redeliveries(spark, odd_dir):
    t = Tables(spark, odd_dir)
    requests = t["requests"]
    base = tempfile.mkdtemp(prefix="feed-")
    root = tempfile.mkdtemp(prefix="stream-")
    h = F.pmod(F.xxhash64("request_id"), F.lit(3))
    parts = [requests.where(h == i) for i in range(3)]
    statics = (t["listings_enriched_final"], t["mapping"], t["mapping_metro"], t["predictions"])
    _write_parts(base, "requests", [parts[0]])
    SR.start_recommend_stream(Tables(spark, base).stream("requests", 1), *statics, root).awaitTermination()
    # After the stop: the rest arrives, plus a redelivery of rows already scored.
    _write_parts(base, "requests", [parts[1], parts[2], parts[0].limit(40)])
    SR.start_recommend_stream(Tables(spark, base).stream("requests", 1), *statics, root).awaitTermination()
    got = SR.recommend_stream_results(spark, root)
    want = R.score_requests(requests, *statics)
    assert _rows(got, "request_id") == _rows(want, "request_id")
    assert got.count() == requests.select("request_id").distinct().count()


def test_arrivals_stream_counts_each_listing_once(spark, odd_dir):
    listing = Tables(spark, odd_dir)["listing"]
    base = tempfile.mkdtemp(prefix="feed-")
    root = tempfile.mkdtemp(prefix="stream-")
    parts = _split(listing, 3)
    _write_parts(base, "listing", parts)
    SL.start_listing_arrivals_stream(Tables(spark, base).stream("listing", 1), root).awaitTermination()
    got = SL.listing_arrivals_results(spark, root)
    assert got.agg(F.sum("new_listings")).first()[0] == listing.select("listing_id").distinct().count()


def test_volume_counts_resume_after_stop(spark, odd_dir):
    t = Tables(spark, odd_dir)
    requests = t["requests"]
    base = tempfile.mkdtemp(prefix="feed-")
    root = tempfile.mkdtemp(prefix="stream-")
    h = F.pmod(F.xxhash64("request_id"), F.lit(2))
    first, second = requests.where(h == 0), requests.where(h == 1)
    schools = t["listings_enriched_final"]
    _write_parts(base, "requests", [first])
    SR.start_request_volume_stream(Tables(spark, base).stream("requests", 1), schools,
                                   root).awaitTermination()
    _write_parts(base, "requests", [second, first.limit(25)])
    SR.start_request_volume_stream(Tables(spark, base).stream("requests", 1), schools,
                                   root).awaitTermination()
    lookup = R.metro_lookup(schools)
    uniq = requests.dropDuplicates(["request_id"])
    want = (uniq.join(lookup, uniq["cbsatitle"] == lookup["_title"], "left")
            .groupBy(F.col("_cbsa").alias("cbsa"), SR.hour_start("submitted_at").alias("window_start"))
            .count())
    assert _rows(SR.request_volume_results(spark, root), "cbsa") == _rows(want, "cbsa")


def test_arrivals_resume_after_stop(spark, odd_dir):
    listing = Tables(spark, odd_dir)["listing"]
    base = tempfile.mkdtemp(prefix="feed-")
    root = tempfile.mkdtemp(prefix="stream-")
    parts = _split(listing, 2)
    _write_parts(base, "listing", [parts[0]])
    SL.start_listing_arrivals_stream(Tables(spark, base).stream("listing", 1), root).awaitTermination()
    _write_parts(base, "listing", [parts[1], parts[0].limit(30)])
    SL.start_listing_arrivals_stream(Tables(spark, base).stream("listing", 1), root).awaitTermination()
    first = listing.groupBy("listing_id").agg(F.min(F.struct("scraped_at", "source")).alias("f"))
    want = (first.select(F.to_date(F.col("f.scraped_at")).alias("day"),
                         F.col("f.source").alias("source"))
            .groupBy("day", "source").agg(F.count(F.lit(1)).alias("new_listings")))
    assert _rows(SL.listing_arrivals_results(spark, root), "day") == _rows(want, "day")


def test_jobs_go_on_from_their_state_folder(spark, odd_dir):
    listing = Tables(spark, odd_dir)["listing"]
    base, state = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="state-")
    first, second, third = _split(listing, 3)
    path = _write_parts(base, "listing", [first, second.limit(5)])
    jobs.listing_upsert(spark, base, f"{state}/store").count()
    jobs.listing_arrivals_daily(spark, base, f"{state}/stream").count()
    merged = appended(spark, f"{state}/store").count()
    jobs.listing_upsert(spark, base, f"{state}/store").count()
    assert appended(spark, f"{state}/store").count() == merged
    _write_parts(base, "listing", [third])
    # The newest file is replaced under its old name, as a feed that corrects itself would.
    replaced = max(glob.glob(f"{path}/*.parquet"), key=os.path.getmtime)
    whole = tempfile.mkdtemp(prefix="new-") + "/listing"
    second.unionByName(third).coalesce(1).write.parquet(whole)
    shutil.copyfile(glob.glob(f"{whole}/*.parquet")[0], replaced)
    checksum = os.path.join(path, f".{os.path.basename(replaced)}.crc")
    shutil.copyfile(glob.glob(f"{whole}/.*.parquet.crc")[0], checksum)
    assert (_rows(jobs.listing_upsert(spark, base, f"{state}/store"), "listing_id")
            == _rows(L.current_listings(listing), "listing_id"))
    total = jobs.listing_arrivals_daily(spark, base, f"{state}/stream").agg(F.sum("new_listings"))
    assert total.first()[0] == listing.select("listing_id").distinct().count()
