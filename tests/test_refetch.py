"""Overdue requests over several landings, on made-up responses."""

import datetime as dt
import os

from campaignkit.streaming.refetch import read_overdue, start_refetch_watch

SCHEMA = "request_id string, endpoint string, page_num int, page_size int, attempt int, http_status int, fetched_at timestamp_ntz, body string"
START = dt.datetime(2024, 5, 1)


def _page(request, page, hours, pages=1, attempt=1, status=200):
    body = f'{{"code": 0, "data": {{"totalPage": {pages}, "list": [{{"taskNo": "1"}}]}}}}'
    return (request, "tasks", page, 20, attempt, status, START + dt.timedelta(hours=hours), body if status == 200 else None)


class _Watch:
    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def land(self, *rows):
        landing = os.path.join(self.folder, "landing")
        self.spark.createDataFrame(list(rows), SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = self.spark.readStream.schema(SCHEMA).parquet(landing)
        start_refetch_watch(self.spark, stream, os.path.join(self.folder, "ck"), os.path.join(self.folder, "table"))
        rows = read_overdue(self.spark, os.path.join(self.folder, "table")).collect()
        return {r.request_id: (list(r.missing_pages), (r.last_fetched - START) / dt.timedelta(hours=1)) for r in rows}


def test_reports_are_made_once_withdrawn_and_renewed(spark, scratch):
    watch = _Watch(spark, scratch)
    # a misses pages 2 and 3, b its first page; c is complete.
    assert watch.land(_page("a", 1, 0, pages=3), _page("b", 1, 5, status=500), _page("c", 1, 29)) == {"a": ([2, 3], 0.0)}
    # Exactly the waiting time isn't too long yet, a moment more is. A page landed again changes nothing.
    assert watch.land(_page("a", 1, 0, pages=3), _page("c", 1, 29.001, attempt=2)) == {"a": ([2, 3], 0.0), "b": ([1], 5.0)}
    # One late page renews the report of a, the first page of b withdraws its.
    assert watch.land(_page("a", 3, 1, pages=3), _page("b", 1, 4, attempt=2)) == {"a": ([2], 1.0)}
    # A new failed attempt gives a more time.
    assert watch.land(_page("a", 2, 20, attempt=1, status=429)) == {}
    assert watch.land(_page("c", 1, 50, attempt=3)) == {"a": ([2], 20.0)}
    assert watch.land(_page("a", 2, 51, attempt=2)) == {}
