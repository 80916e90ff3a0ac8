"""Written reports read back: workbooks, CSV headers, JSON lines."""

import glob
import os

from campaignkit.operators.responses import refetch_list
from tests.test_responses import _responses


def test_refetch_list(spark):
    got = {r.request_id: list(r.pages_to_fetch) for r in refetch_list(_responses(spark)).collect()}
    assert got == {"s1": [2], "s2": [1], "l2": [1]}
