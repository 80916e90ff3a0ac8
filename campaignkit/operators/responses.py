"""Landed API responses: validation, the page rules of each endpoint, and record extraction.

A ``responses`` row is one fetch attempt of one page of one request. Attempts are validated
by HTTP status, JSON validity and the endpoint's envelope; each page keeps its first valid
attempt. Page 1 then says how many pages the request has, and the page rules decide which
pages count:

* search: ``ceil(data.total / page_size)`` pages (a page size of 0 means 20), at least 1;
* tasks: ``data.totalPage``, 1 when 0 or absent;
* heat: ``data.totalPage``, 0 when absent; the pull stops at the first empty page after page 1;
* lookup: a single page whose ``data`` is the creator.

Bodies are parsed once into a typed struct whose record lists stay JSON text, so records can
be exported raw and parsed further only where needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENVELOPE_SCHEMA = (
    "struct<success: boolean, code: int, msg: string, "
    "data: struct<total: bigint, totalPage: int, kols: array<string>, list: array<string>>>"
)
DEFAULT_PAGE_SIZE = 20


def _envelope(body: Column) -> Column:
    return F.from_json(body, ENVELOPE_SCHEMA)


def is_json_object(text: Column) -> Column:
    """Whether a text is one JSON object and nothing else.

    Read as the only element of an array: the parser alone would stop at the end of the first
    object and pass whatever follows it.
    """
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(wrapped) == 1) & text.rlike(r"^\s*\{"), F.lit(False))


def validate_row(attempts: DataFrame) -> DataFrame:
    """Add ``reason`` to each attempt: the HTTP status when it is not 200, else ``invalid_json``
    when the body is not a JSON object, else ``bad_envelope`` when the endpoint's envelope
    check fails; null for a valid attempt. Each row is judged on its own."""
    env = _envelope(F.col("body"))
    data_text = F.get_json_object(F.col("body"), "$.data")
    envelope_ok = (
        F.when(F.col("endpoint") == "search", F.coalesce(env["success"], F.lit(False)))
        .when(F.col("endpoint") == "tasks", F.coalesce(env["code"] == 0, F.lit(False)))
        .when(
            F.col("endpoint") == "heat",
            F.coalesce((env["code"] == 0) & env["success"], F.lit(False)),
        )
        .when(F.col("endpoint") == "lookup", F.coalesce(is_json_object(data_text), F.lit(False)))
        .otherwise(F.lit(False))
    )
    reason = (
        F.when(F.col("http_status") != 200, F.col("http_status").cast("string"))
        .when(F.col("body").isNull() | ~is_json_object(F.col("body")), F.lit("invalid_json"))
        .when(~envelope_ok, F.lit("bad_envelope"))
    )
    return attempts.withColumn("reason", reason)


def validate_attempts(responses: DataFrame) -> DataFrame:
    """One row per distinct (request_id, page_num, attempt) with ``valid``, ``reason`` and ``chosen``.

    ``chosen`` marks the valid attempt with the smallest number per (request_id, page_num).
    One aggregate per page gathers its distinct attempts (a page has as many as it was
    retried). Repeated landings of an attempt are copies; the set aggregate drops them on the
    map side, so even a much-repeated landing never reaches one task whole.
    """
    attempts = responses.select("request_id", "page_num", "attempt", "endpoint", "http_status", "body")
    checked = validate_row(attempts).select(
        "request_id", "page_num", F.struct("attempt", "endpoint", "reason").alias("a")
    )
    per_page = checked.groupBy("request_id", "page_num").agg(F.collect_set("a").alias("tries"))
    first_valid = F.array_min(
        F.transform(F.filter("tries", lambda x: x["reason"].isNull()), lambda x: x["attempt"])
    )
    rows = per_page.select("request_id", "page_num", first_valid.alias("_first"), F.explode("tries").alias("t"))
    return rows.select(
        "request_id", "page_num", F.col("t.attempt").alias("attempt"), F.col("t.endpoint").alias("endpoint"),
        F.col("t.reason").isNull().alias("valid"), F.col("t.reason").alias("reason"),
        F.coalesce(F.col("t.attempt") == F.col("_first"), F.lit(False)).alias("chosen"),
    )


def chosen_pages(responses: DataFrame) -> DataFrame:
    """The chosen attempt of every page, with its parsed envelope as ``env``.

    One aggregate per (request_id, page_num): the valid attempt with the smallest number.
    Attempts are judged row by row first, so no join back to the attempts is needed.
    """
    cols = ["endpoint", "request_params", "page_size", "attempt", "fetched_at", "body"]
    checked = validate_row(responses.select("request_id", "page_num", "http_status", *cols))
    best = (
        checked.where(F.col("reason").isNull())
        .groupBy("request_id", "page_num")
        .agg(F.min_by(F.struct(*cols), F.col("attempt")).alias("_c"))
    )
    return best.select(
        "request_id", F.col("_c.endpoint").alias("endpoint"), F.col("_c.request_params").alias("request_params"),
        "page_num", *[F.col(f"_c.{c}").alias(c) for c in ("page_size", "attempt", "fetched_at", "body")],
        _envelope(F.col("_c.body")).alias("env"),
    )


def _records(endpoint: Column, env: Column) -> Column:
    return F.when(endpoint == "search", env["data"]["kols"]).otherwise(env["data"]["list"])


def summarised_attempts(attempts: DataFrame) -> DataFrame:
    """Add ``reason`` and ``summary``: the few numbers of an attempt that the page rules need."""
    checked = validate_row(attempts)
    env = _envelope(F.col("body"))
    summary = F.struct(
        F.col("page_num").cast("int").alias("page_num"),
        F.col("attempt").cast("int").alias("attempt"),
        F.col("page_size").cast("int").alias("page_size"),
        F.when(F.col("endpoint") == "lookup", F.lit(1))
        .otherwise(F.coalesce(F.size(_records(F.col("endpoint"), env)), F.lit(0)))
        .cast("bigint").alias("n_records"),
        env["data"]["total"].alias("total"),
        env["data"]["totalPage"].alias("total_page"),
    )
    return checked.withColumn("summary", summary)


def request_pages(responses: DataFrame) -> DataFrame:
    """One row per request: its endpoint and the summary of each page's chosen attempt.

    Every attempt is judged once and reduced to a few numbers (records on the page, the
    totals page 1 reports); bodies do not travel further. ``pages`` holds one struct per
    page that has a valid attempt, bounded by the request's page count.
    """
    attempts = responses.select(
        "request_id", "page_num", "attempt", "endpoint", "http_status", "page_size", "body"
    )
    per_page = summarised_attempts(attempts).groupBy("request_id", "page_num").agg(
        F.first("endpoint").alias("endpoint"),
        F.min_by("summary", F.when(F.col("reason").isNull(), F.col("attempt"))).alias("chosen"),
    )
    return per_page.groupBy("request_id").agg(
        F.first("endpoint").alias("endpoint"),
        F.collect_list(F.col("chosen")).alias("pages"),
    )


def page_limits(requests: DataFrame) -> DataFrame:
    """Add ``expected_pages``, ``last_page`` and the sorted ``kept`` page summaries per request."""
    pages = F.col("pages")
    endpoint = F.col("endpoint")
    first = F.try_element_at(F.filter(pages, lambda x: x["page_num"] == 1), F.lit(1))
    size = F.when(first["page_size"] == 0, F.lit(DEFAULT_PAGE_SIZE)).otherwise(first["page_size"])
    total_page = first["total_page"]
    expected = F.when(first.isNull(), F.lit(None)).otherwise(
        F.when(endpoint == "search", F.greatest(F.ceil(first["total"] / size), F.lit(1)))
        .when(endpoint == "tasks", F.when(F.coalesce(total_page, F.lit(0)) == 0, F.lit(1)).otherwise(total_page))
        .when(endpoint == "heat", F.coalesce(total_page, F.lit(0)))
        .when(endpoint == "lookup", F.lit(1))
    ).cast("int")
    with_expected = requests.withColumn("expected_pages", expected)
    e = F.col("expected_pages")
    empty_after_first = F.filter(
        pages, lambda x: (endpoint == "heat") & (x["page_num"] >= 2) & (x["page_num"] <= e) & (x["n_records"] == 0)
    )
    stop = F.array_min(F.transform(empty_after_first, lambda x: x["page_num"]))
    last = F.coalesce(F.least(stop, e), e)
    with_last = with_expected.withColumn("last_page", last)
    lp = F.col("last_page")
    kept = F.filter(
        pages, lambda x: e.isNotNull() & ((x["page_num"] == 1) | ((x["page_num"] >= 2) & (x["page_num"] <= lp)))
    )
    return with_last.withColumn("kept", F.array_sort(kept))


def kept_pages(responses: DataFrame) -> DataFrame:
    """The kept pages with their bodies: the chosen attempt of each page the rules keep."""
    limits = page_limits(request_pages(responses))
    keys = limits.select("request_id", F.explode("kept").alias("k")).select(
        "request_id", F.col("k.page_num").alias("page_num"), F.col("k.attempt").alias("attempt")
    )
    bodies = responses.select(
        "request_id", "page_num", "attempt", "endpoint", "request_params", "page_size", "fetched_at", "body"
    ).join(keys, ["request_id", "page_num", "attempt"], "left_semi")
    # Repeated landings of one attempt are copies; keep one.
    one = bodies.dropDuplicates(["request_id", "page_num", "attempt"])
    return one.withColumn("env", _envelope(F.col("body")))


def page_coverage(responses: DataFrame) -> DataFrame:
    """Per request: pages the API said exist, pages kept, pages missing, records, completeness."""
    return coverage(request_pages(responses))


def coverage(requests: DataFrame) -> DataFrame:
    """The coverage of requests from the summaries of their pages, as :func:`request_pages` gives them."""
    limits = page_limits(requests)
    kept_nums = F.transform(F.col("kept"), lambda x: x["page_num"])
    span = F.when(F.col("last_page") >= 2, F.sequence(F.lit(2), F.col("last_page"))).otherwise(
        F.array().cast("array<int>")
    )
    missing = F.when(F.col("expected_pages").isNull(), F.array().cast("array<int>")).otherwise(
        F.array_except(span, kept_nums)
    )
    records = F.aggregate(F.col("kept"), F.lit(0).cast("bigint"), lambda acc, x: acc + x["n_records"])
    return limits.select(
        "request_id",
        "endpoint",
        "expected_pages",
        kept_nums.alias("kept_pages"),
        missing.alias("missing_pages"),
        records.alias("records"),
        (F.col("expected_pages").isNotNull() & (F.size(missing) == 0)).alias("complete"),
    )


def page_records(responses: DataFrame, endpoint: str) -> DataFrame:
    """One row per record of the kept pages of one endpoint: request, page, 0-based position, JSON text."""
    kept = kept_pages(responses.where(F.col("endpoint") == endpoint))
    return kept.select(
        "request_id", "page_num", "fetched_at",
        F.posexplode(_records(F.col("endpoint"), F.col("env"))).alias("pos", "record"),
    )


# ---- reference SQL (DuckDB, over the landed tables as views) -------------------------------

INT_JSON = "('UBIGINT', 'BIGINT')"
NUMBER_JSON = "('UBIGINT', 'BIGINT', 'DOUBLE', 'UHUGEINT', 'HUGEINT')"


def _is_true(doc: str, path: str) -> str:
    return f"(json_type({doc}, '{path}') = 'BOOLEAN' AND CAST(json_extract({doc}, '{path}') AS BOOLEAN))"


def _is_zero(doc: str, path: str) -> str:
    return f"(json_type({doc}, '{path}') IN {INT_JSON} AND CAST(json_extract({doc}, '{path}') AS HUGEINT) = 0)"


CHECKED_CTE = f"""
attempts AS (SELECT DISTINCT ON (request_id, page_num, attempt) * FROM responses),
checked AS (
  SELECT *, CASE
    WHEN http_status <> 200 THEN CAST(http_status AS VARCHAR)
    WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'invalid_json'
    WHEN NOT coalesce(CASE endpoint
        WHEN 'search' THEN {_is_true('body', '$.success')}
        WHEN 'tasks' THEN {_is_zero('body', '$.code')}
        WHEN 'heat' THEN {_is_zero('body', '$.code')} AND {_is_true('body', '$.success')}
        WHEN 'lookup' THEN json_type(body, '$.data') = 'OBJECT'
        ELSE false END, false) THEN 'bad_envelope' END AS reason
  FROM attempts
)"""

PAGE_VALIDATION_SQL = f"""
WITH {CHECKED_CTE}
SELECT request_id, page_num, attempt, endpoint, reason IS NULL AS valid, reason,
       coalesce(attempt = min(CASE WHEN reason IS NULL THEN attempt END) OVER (PARTITION BY request_id, page_num), false) AS chosen
FROM checked"""

_RECORDS_PATH = "CASE WHEN endpoint = 'search' THEN '$.data.kols' ELSE '$.data.list' END"

KEPT_PAGES_CTE = f"""{CHECKED_CTE},
chosen AS (
  SELECT * FROM checked WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY request_id, page_num ORDER BY attempt) = 1
),
pages AS (
  SELECT *,
    CASE WHEN endpoint = 'lookup' THEN 1
         WHEN json_type(body, {_RECORDS_PATH}) = 'ARRAY' THEN json_array_length(body, {_RECORDS_PATH}) ELSE 0 END AS n,
    CASE WHEN json_type(body, '$.data.total') IN {INT_JSON} THEN CAST(json_extract(body, '$.data.total') AS BIGINT) END AS total,
    CASE WHEN json_type(body, '$.data.totalPage') IN {INT_JSON} THEN CAST(json_extract(body, '$.data.totalPage') AS BIGINT) END AS total_page
  FROM chosen
),
firsts AS (
  SELECT request_id, CAST(CASE endpoint
      WHEN 'search' THEN greatest(ceil(total / (CASE WHEN page_size = 0 THEN 20 ELSE page_size END)), 1)
      WHEN 'tasks' THEN CASE WHEN coalesce(total_page, 0) = 0 THEN 1 ELSE total_page END
      WHEN 'heat' THEN coalesce(total_page, 0)
      WHEN 'lookup' THEN 1 END AS INT) AS expected
  FROM pages WHERE page_num = 1
),
stops AS (
  SELECT p.request_id, min(p.page_num) AS stop FROM pages p JOIN firsts f USING (request_id)
  WHERE p.endpoint = 'heat' AND p.page_num >= 2 AND p.page_num <= f.expected AND p.n = 0 GROUP BY p.request_id
),
limits AS (
  SELECT f.request_id, f.expected, coalesce(least(s.stop, f.expected), f.expected) AS last_page
  FROM firsts f LEFT JOIN stops s USING (request_id)
),
kept AS (
  SELECT p.* FROM pages p JOIN limits l USING (request_id)
  WHERE p.page_num = 1 OR (p.page_num >= 2 AND p.page_num <= l.last_page)
)"""

PAGE_COVERAGE_SQL = f"""
WITH {KEPT_PAGES_CTE},
gathered AS (SELECT request_id, list_sort(list(page_num)) AS kept_pages, sum(n) AS records FROM kept GROUP BY request_id),
requests AS (SELECT DISTINCT ON (request_id) request_id, endpoint FROM responses)
SELECT r.request_id, r.endpoint, l.expected AS expected_pages,
       coalesce(g.kept_pages, []) AS kept_pages,
       CASE WHEN l.expected IS NULL THEN []
            ELSE list_filter(range(2, l.last_page + 1), lambda x: NOT list_contains(coalesce(g.kept_pages, []), x)) END AS missing_pages,
       CAST(coalesce(g.records, 0) AS BIGINT) AS records,
       l.expected IS NOT NULL AND len(missing_pages) = 0 AS complete
FROM requests r LEFT JOIN limits l USING (request_id) LEFT JOIN gathered g USING (request_id)"""


def records_sql(endpoint: str) -> str:
    """DuckDB statement: one row per record of the kept pages of ``endpoint``."""
    path = "$.data.kols" if endpoint == "search" else "$.data.list"
    return f"""
WITH {KEPT_PAGES_CTE},
lists AS (
  SELECT request_id, page_num, fetched_at,
         CASE WHEN json_type(body, '{path}') = 'ARRAY' THEN json_extract(body, '{path}[*]') END AS l
  FROM kept WHERE endpoint = '{endpoint}'
)
SELECT request_id, page_num, fetched_at, unnest(range(len(l))) AS pos, unnest(l) AS record FROM lists"""


def refetch_list(responses: DataFrame) -> DataFrame:
    """Incomplete requests with the pages to fetch again (page 1 when it never arrived valid)."""
    return pages_to_fetch(page_coverage(responses))


def pages_to_fetch(covered: DataFrame) -> DataFrame:
    pages = F.when(F.col("expected_pages").isNull(), F.array(F.lit(1))).otherwise(F.col("missing_pages"))
    return covered.where(~F.col("complete")).select("request_id", "endpoint", pages.alias("pages_to_fetch"))
