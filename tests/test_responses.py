import datetime as dt
import json

from campaignkit.operators.responses import page_coverage, validate_attempts

SCHEMA = (
    "request_id string, endpoint string, request_params string, page_num int, page_size int, "
    "attempt int, http_status int, fetched_at timestamp_ntz, body string"
)
T0 = dt.datetime(2024, 5, 1, 10, 0, 0)


def _row(req, endpoint, page, body, attempt=1, status=200, size=20):
    text = body if isinstance(body, str) or body is None else json.dumps(body, ensure_ascii=False)
    return (req, endpoint, "{}", page, size, attempt, status, T0 + dt.timedelta(minutes=page, seconds=attempt), text)


def _search(total, kols, ok=True):
    return {"success": ok, "code": 0, "msg": "", "data": {"total": total, "kols": kols}}


def _list(endpoint, items, total_page=None):
    data = {"list": items}
    if total_page is not None:
        data["totalPage"] = total_page
    body = {"code": 0, "msg": "", "data": data}
    if endpoint == "heat":
        body["success"] = True
    return body


def _responses(spark):
    k = [{"userId": "u1"}]
    rows = [
        # search: 41 results in pages of 20; page 2 has a bad envelope
        _row("s1", "search", 1, _search(41, k)),
        _row("s1", "search", 2, _search(41, k, ok=False)),
        _row("s1", "search", 3, _search(41, k)),
        # search: page 1 rejected
        _row("s2", "search", 1, _search(41, k, ok=False)),
        # tasks: three pages, page 2 empty
        _row("t1", "tasks", 1, _list("tasks", [{"taskNo": "a", "orderVos": [{"orderId": "o1"}, {"orderId": "o2"}]}], 3)),
        _row("t1", "tasks", 2, _list("tasks", [], 3)),
        _row("t1", "tasks", 3, _list("tasks", [{"taskNo": "b", "orderVos": None}, {"taskNo": "c"}], 3)),
        # heat: three pages, page 2 empty stops the pull
        _row("h1", "heat", 1, _list("heat", [{"a": 1}], 3), size=50),
        _row("h1", "heat", 2, _list("heat", [], 3), size=50),
        _row("h1", "heat", 3, _list("heat", [{"a": 2}], 3), size=50),
        # heat without totalPage keeps page 1 only
        _row("h2", "heat", 1, _list("heat", [{"a": 1}, {"a": 2}]), size=50),
        _row("h2", "heat", 2, _list("heat", [{"a": 3}]), size=50),
        # a retried page: server error, truncated JSON, then a good answer (landed twice)
        _row("t2", "tasks", 1, "<html>502</html>", attempt=1, status=502),
        _row("t2", "tasks", 1, '{"code": 0, "data": {"list": [', attempt=2),
        _row("t2", "tasks", 1, _list("tasks", [], None), attempt=3),
        _row("t2", "tasks", 1, _list("tasks", [], None), attempt=3),
        # lookups: one found, one with null data
        _row("l1", "lookup", 1, {"data": {"userId": "u9", "name": "n"}}, size=1),
        _row("l2", "lookup", 1, {"data": None}, size=1),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_page_validation(spark):
    got = {(r.request_id, r.page_num, r.attempt): (r.reason, r.chosen) for r in validate_attempts(_responses(spark)).collect()}
    assert got[("s1", 2, 1)] == ("bad_envelope", False)
    assert got[("t2", 1, 1)] == ("502", False)
    assert got[("t2", 1, 2)] == ("invalid_json", False)
    assert got[("t2", 1, 3)] == (None, True)
    assert got[("l2", 1, 1)] == ("bad_envelope", False)
    assert got[("l1", 1, 1)] == (None, True)
    assert len(got) == 17


def test_page_rules(spark):
    cov = {r.request_id: r for r in page_coverage(_responses(spark)).collect()}
    assert (cov["s1"].expected_pages, list(cov["s1"].kept_pages), list(cov["s1"].missing_pages), cov["s1"].complete) == (3, [1, 3], [2], False)
    assert cov["s1"].records == 2
    assert (cov["s2"].expected_pages, list(cov["s2"].kept_pages), cov["s2"].records, cov["s2"].complete) == (None, [], 0, False)
    assert (list(cov["t1"].kept_pages), cov["t1"].records, cov["t1"].complete) == ([1, 2, 3], 3, True)
    assert (list(cov["h1"].kept_pages), list(cov["h1"].missing_pages), cov["h1"].records) == ([1, 2], [], 1)
    assert (cov["h2"].expected_pages, list(cov["h2"].kept_pages), cov["h2"].records) == (0, [1], 2)
    assert (cov["t2"].expected_pages, list(cov["t2"].kept_pages)) == (1, [1])
    assert (cov["l1"].records, cov["l2"].complete) == (1, False)
