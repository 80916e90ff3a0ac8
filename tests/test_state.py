"""Clusters, upserts and streaming restarts."""

import os

from campaignkit.operators.accounts import upsert_accounts
from campaignkit.plans.payout import build_payout

ACC = (
    "red_id string, nickname string, cloud_name string, cloud_phone string, "
    "cloud_bank_number string, cloud_id_number string, submitted_at string"
)


def _brute_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    owners = {}
    for red_id, phone, bank, ident in rows:
        find(red_id)
        keys = []
        if phone and phone.strip():
            keys.append("p" + phone.strip())
        if bank and "".join(bank.split()):
            keys.append("b" + "".join(bank.split()))
        if ident and ident.strip():
            keys.append("i" + ident.strip())
        for k in keys:
            if k in owners:
                parent[find(red_id)] = find(owners[k])
            else:
                owners[k] = red_id
    groups = {}
    for r in parent:
        groups.setdefault(find(r), []).append(r)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_account_upsert_is_idempotent(spark, scratch):
    first = spark.createDataFrame([("r1", "a", "Old", "1", "2", "3", "2024-01-01"), ("r2", "b", "B", "1", "2", "3", "2024-01-01")], ACC)
    later = spark.createDataFrame([("r1", "a", "New", "1", "2", "3", "2024-02-01"), ("r1", "a", "Older", "1", "2", "3", "2023-02-01")], ACC)
    table = os.path.join(scratch, "accounts")
    upsert_accounts(spark, table, first)
    once = sorted(tuple(r) for r in upsert_accounts(spark, table, later).collect())
    twice = sorted(tuple(r) for r in upsert_accounts(spark, table, later).collect())
    assert once == twice
    assert {r[0]: r[2] for r in once} == {"r1": "New", "r2": "B"}


def _land(spark, df, folder, name):
    df.write.mode("append").parquet(os.path.join(folder, name))


SNAP = "url string, fetched_at timestamp_ntz, fetch_status string, html string"
