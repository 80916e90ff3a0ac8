"""Requests whose missing pages stay away too long, found while responses land.

Every request has a timer that runs out when the newest response of all lies more than a given
time after the request's own last one. Whatever then is missing is reported. A page that lands
later, in whatever order, sets the timer again: the report is withdrawn, or renewed with what is
still missing. Time is the responses' own, never the clock.

The state of a request is a few numbers for each of its pages. Which pages are missing follows from
them by the same rules as in the coverage report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from campaignkit.operators.responses import coverage, pages_to_fetch, summarised_attempts
from campaignkit.session import work_path
from campaignkit.sources.growing import GrowingTable
from campaignkit.sources.tables import stream_table

WAIT = dt.timedelta(hours=24)
PAGE = "page_num int, attempt int, page_size int, n_records bigint, total bigint, total_page bigint"
PAGE_FIELDS = [field.split()[0] for field in PAGE.split(", ")]
CHANGE = f"request_id string, endpoint string, nth bigint, overdue boolean, last bigint, pages array<struct<{PAGE}>>"
REPORT = "request_id string, endpoint string, nth bigint, missing_pages array<int>, last_fetched timestamp_ntz, due_at timestamp_ntz"
STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


class Waiting(StatefulProcessor):
    """Tells when a request becomes overdue, and when that no longer holds."""

    def __init__(self, wait: dt.timedelta):
        self.wait = wait // dt.timedelta(microseconds=1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pages = handle.getMapState("pages", "page int", PAGE)
        self.request = handle.getValueState("request", "endpoint string, last bigint, nth bigint, overdue boolean")

    def _timer(self, last: int) -> int:
        # The first millisecond after the due time.
        return (last + self.wait) // 1000 + 1

    def _change(self, key: tuple, endpoint: str, last: int, nth: int, overdue: bool) -> Row:
        self.request.update((endpoint, last, nth, overdue))
        pages = [tuple(page) for _, page in self.pages.iterator()] if overdue else []
        return Row(request_id=key[0], endpoint=endpoint, nth=nth, overdue=overdue, last=last, pages=pages)

    def handleInputRows(self, key, rows, timerValues):
        endpoint, last, nth, overdue = self.request.get() if self.request.exists() else (None, None, 0, False)
        before, news = last, last is None
        for row in rows:
            endpoint = endpoint or row.endpoint
            last = row.fetched if last is None else max(last, row.fetched)
            number = (row.page_num,)
            if row.valid and not (self.pages.containsKey(number) and self.pages.getValue(number)[1] <= row.attempt):
                self.pages.updateValue(number, tuple(row[c] for c in PAGE_FIELDS))
                news = True
        if not news and last == before:
            return  # landed before
        if before is not None:
            self.handle.deleteTimer(self._timer(before))
        self.handle.registerTimer(self._timer(last))
        if overdue:
            yield self._change(key, endpoint, last, nth + 1, False)
        else:
            self.request.update((endpoint, last, nth, False))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        endpoint, last, nth, _ = self.request.get()
        yield self._change(key, endpoint, last, nth + 1, True)

    def close(self) -> None:
        pass


def _time(micros: Column | str) -> Column:
    return F.expr(_EPOCH) + F.make_dt_interval(secs=F.col(micros).cast("decimal(18,0)") / 1_000_000)


def report_table(path: str) -> GrowingTable:
    return GrowingTable(path, REPORT, ("request_id",))


def read_overdue(spark: SparkSession, table: str) -> DataFrame:
    """The requests that are overdue now, one row each."""
    return report_table(table).read(spark).where(F.size("missing_pages") > 0).drop("nth")


def start_refetch_watch(spark: SparkSession, responses: DataFrame, checkpoint: str, table: str, wait: dt.timedelta = WAIT, trigger: dict | None = None):
    """Keep the overdue requests in ``table`` current while ``responses`` land.

    The default trigger handles all that has landed and stops.
    """
    micros = F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, fetched_at)")
    # The watermark only drives the timers: its column ends here, so that late responses aren't dropped.
    timed = responses.withColumn("fetched", micros).withColumn("clock", F.timestamp_micros("fetched")).withWatermark("clock", "0 seconds")
    attempts = summarised_attempts(timed).select("request_id", "endpoint", "fetched", F.col("reason").isNull().alias("valid"), "summary.*")
    changes = attempts.groupBy("request_id").transformWithState(Waiting(wait), CHANGE, "Append", "eventtime")

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A request that changes twice in one batch counts as it is after the last change.
        newest = batch.groupBy("request_id").agg(F.max_by(F.struct("endpoint", "nth", "overdue", "last", "pages"), "nth").alias("c")).select("request_id", "c.*")
        newest = newest.checkpoint(eager=True)
        missing = pages_to_fetch(coverage(newest.where("overdue").select("request_id", "endpoint", "pages"))).drop("endpoint")
        due = F.make_dt_interval(secs=F.lit(wait.total_seconds()))
        reports = newest.join(missing, "request_id", "left").select(
            "request_id", "endpoint", "nth", F.coalesce("pages_to_fetch", F.array().cast("array<int>")).alias("missing_pages"),
            _time("last").alias("last_fetched"), (_time("last") + due).alias("due_at"),
        )
        report_table(table).upsert(spark, reports, ["nth"], batch_id + 1)

    writer = changes.writeStream.outputMode("append").foreachBatch(publish).option("checkpointLocation", checkpoint)
    store = spark.conf.get(STORE)
    spark.conf.set(STORE, ROCKSDB)  # the only store with timers; a query keeps the one it was started with
    try:
        query = writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        spark.conf.set(STORE, store)
    if not trigger or trigger.get("availableNow"):
        query.awaitTermination()
    return query


def page_refetch_stream(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose missing pages have stayed away for more than a day."""
    folder = work_path(spark, "page_refetch_stream", root)
    start_refetch_watch(spark, stream_table(spark, root, "responses"), f"{folder}/checkpoint", f"{folder}/table")
    return read_overdue(spark, f"{folder}/table")
