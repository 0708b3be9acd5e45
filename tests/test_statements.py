"""Test that each report with a reference SQL statement returns the same result as that statement."""

import pytest

from hearthcast.statements import load_sql_statements
from tests.support import (
    LARGE_DATA_CONF,
    assert_tables_equal,
    configured,
    run_statement,
    run_reports_concurrently,
)


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def reports(spark, tables, odd_dir):
    with configured(spark, LARGE_DATA_CONF if tables == odd_dir else {}):
        return run_reports_concurrently(spark, load_sql_statements(), tables)


@pytest.mark.parametrize("name", load_sql_statements())
def test_report_matches_reference_sql(reports, tables, name):
    assert_tables_equal(reports[name].result(), run_statement(name, tables))
