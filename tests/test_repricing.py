"""Payouts re-priced as registrations, posts and agency changes arrive, and creator history."""

import datetime as dt
import os

from campaignkit.plans.creator_history import creator_versions
from campaignkit.plans.payout import SUBMISSION_COLUMNS

POSTS = "row_id long, " + ", ".join(f"{c} string" for c in SUBMISSION_COLUMNS[1:])
ACCOUNTS = (
    "red_id string, nickname string, cloud_name string, cloud_phone string, cloud_bank_number string, "
    "cloud_id_number string, submitted_at string"
)
CHANGES = "change_id long, nickname string, is_member boolean, changed_at timestamp_ntz"


def _post(row_id, nickname, likes="0", fans="1万"):
    # made-up form row for the test
    row = dict.fromkeys(SUBMISSION_COLUMNS) | {"campaign": "c", "note_url": "u", "nickname": nickname, "like_number": likes, "fans": fans}
    return (row_id, *[row[c] for c in SUBMISSION_COLUMNS[1:]])


def _day(n):
    return dt.datetime(2024, 1, n)


def _account(red_id, nickname, payee, day):
    return (red_id, nickname, payee, "1", "2", "3", f"2024-01-{day:02d} 10:00:00")  # made-up registration


def test_versions_of_a_creator(spark):
    schema = "userId string, last_seen timestamp_ntz, fansNum long, clickMidNum long, businessNoteCount long, picturePrice double, videoPrice double"
    rows = [
        ("a", _day(4), 20, 5, 1, 1.0, None), ("a", _day(1), 10, None, 1, 1.0, None), ("a", _day(2), None, None, 1, 1.0, None),
        ("a", _day(3), 10, 5, 1, 1.0, None), ("a", _day(5), 10, 5, 1, 1.0, None), ("b", _day(1), None, None, None, None, None),
    ]
    found = creator_versions(spark.createDataFrame(rows, schema)).orderBy("userId", "version").collect()
    assert [tuple(r)[:7] for r in found] == [
        ("a", 1, _day(1), _day(3), 2, 10, None), ("a", 2, _day(3), _day(4), 1, 10, 5), ("a", 3, _day(4), _day(5), 1, 20, 5),
        ("a", 4, _day(5), None, 1, 10, 5), ("b", 1, _day(1), None, 1, None, None),
    ]
