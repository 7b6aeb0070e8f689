import pytest

from lodestar.plans import runs
from lodestar.plans.runs import _audited_range
from tests.duckdb_check import assert_same

CASES = [("monthly_run_audit", runs.MONTHLY_RUN_AUDIT_SQL), ("trailing_run_health", runs.TRAILING_RUN_HEALTH_SQL)]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same(getattr(runs, name)(spark, base), sql, base)


def test_audited_range_is_one_month_back_exclusive():
    assert _audited_range("2024-02-01") == ("2024-01-02", "2024-02-01")
    assert _audited_range("2024-03-31") == ("2024-03-01", "2024-03-31")
    assert _audited_range("2024-01-15") == ("2023-12-16", "2024-01-15")
