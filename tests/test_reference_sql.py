"""Each query against its DuckDB reference statement, at sf0.01 and on the odd-rows tables."""

import pytest

from campaignkit.plans import followers, links, payout, reports
from tests.reference import assert_same, duck

CASES = [
    ("clean_counts", payout.clean_counts, payout.CLEAN_COUNTS_SQL, 6),
    ("rank_posts", payout.rank_posts, payout.RANK_POSTS_SQL, 6),
    ("agency_members", payout.agency_members_report, payout.AGENCY_MEMBERS_SQL, 6),
    ("account_registry_upsert", payout.account_registry, payout.ACCOUNT_REGISTRY_SQL, 6),
    ("payout_report", payout.payout_report, payout.PAYOUT_REPORT_SQL, 3),
    ("payout_report_internal", payout.payout_report_internal, payout.PAYOUT_REPORT_INTERNAL_SQL, 3),
    ("payout_report_external", payout.payout_report_external, payout.PAYOUT_REPORT_EXTERNAL_SQL, 3),
    ("payout_by_payee", payout.payout_by_payee, payout.PAYOUT_BY_PAYEE_SQL, 6),
    ("campaign_payout_totals", payout.campaign_payout_totals, payout.CAMPAIGN_PAYOUT_TOTALS_SQL, 6),
    ("payout_match_stats", payout.payout_match_stats, payout.PAYOUT_MATCH_STATS_SQL, 6),
    ("unregistered_nicknames", payout.unregistered_nicknames, payout.UNREGISTERED_NICKNAMES_SQL, 6),
    ("shared_nickname_accounts", payout.shared_nickname_accounts, payout.SHARED_NICKNAME_ACCOUNTS_SQL, 6),
    ("duplicate_submissions", payout.duplicate_submissions, payout.DUPLICATE_SUBMISSIONS_SQL, 6),
    ("submission_checks", payout.submission_checks, payout.SUBMISSION_CHECKS_SQL, 6),
    ("follower_audit", followers.follower_audit, followers.FOLLOWER_AUDIT_SQL, 3),
    ("follower_quality_summary", followers.follower_quality_summary, followers.FOLLOWER_QUALITY_SUMMARY_SQL, 6),
    ("followers_to_wan", followers.followers_to_wan, followers.FOLLOWERS_TO_WAN_SQL, 6),
    ("cost_ledger_report", reports.cost_ledger_report, reports.COST_LEDGER_REPORT_SQL, 6),
    ("ledger_totals", reports.ledger_totals, reports.LEDGER_TOTALS_SQL, 4),
    ("like_buckets", reports.like_buckets, reports.LIKE_BUCKETS_SQL, 6),
    ("kpi_progress_report", reports.kpi_progress_report, reports.KPI_PROGRESS_REPORT_SQL, 6),
    ("scan_url_list", links.scan_url_list, links.SCAN_URL_LIST_SQL, 6),
    ("late_submissions", payout.late_submissions, payout.LATE_SUBMISSIONS_SQL, 6),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql,places", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, data_root, scale, name, query, sql, places):
    root = f"{data_root}/{scale}"
    assert_same(query(spark, root), duck(root), sql, places)
