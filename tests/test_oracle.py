"""Every query that has SQL in ``carelake.oracle`` returns the SQL's rows;
the approximate distinct count stays within its error bound."""

import os

import pytest

from carelake import feeds
from carelake import jobs as J
from carelake import queries as Q
from carelake.oracle import ORACLE_SQL
from tests.conftest import DATA
from tests.oracle_check import compare

FOLDERS = ["odd", "sf0.001"]

# Dashboard datasets that show the same rows as a report.
SAME_ROWS = {"exec_age_dist": "report_age_groups", "op_age_dist_master": "report_age_groups",
             "clin_by_risk": "report_risk_categories", "fin_payment_mode": "report_payment_modes"}


def query(name):
    name = SAME_ROWS.get(name, name)
    return getattr(Q, name, None) or getattr(J, name)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, name, folder):
    data_dir = os.path.join(DATA, folder)
    problems = compare(query(name)(spark, data_dir), data_dir, ORACLE_SQL[name])
    assert not problems, problems
