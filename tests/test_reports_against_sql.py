"""Compare every report that can be expressed in SQL with its DuckDB reference query."""

import importlib

import pytest

from tests.comparing import assert_same_rows


def _collect_sql_statements() -> dict:
    sql_by_report = {}
    for area in ("ingestion", "players", "peers", "providers", "teams", "live"):
        report_module, sql_module = (
            importlib.import_module(f"peerpitch.plans.{name}")
            for name in (area, f"{area}_sql")
        )
        for name, report in vars(report_module).items():
            if callable(report) and hasattr(sql_module, name.upper()):
                sql_by_report[report] = getattr(sql_module, name.upper())
    return sql_by_report


REPORTS = _collect_sql_statements()


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(sample, report):
    expected = sample.query(REPORTS[report])
    actual = sample.rows(report)
    assert expected, "the sample should exercise the report"
    assert list(actual[0].asDict()) == list(expected[0])
    assert_same_rows(actual, [row.values() for row in expected])
