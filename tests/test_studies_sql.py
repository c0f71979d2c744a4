"""Studies and reports against independent DuckDB statements."""

import os

import pytest

from panelcast.plans import reports
from tests.sqlcheck import compare, duck


def test_stored_panel_report(spark, sf001):
    found = reports.stored_panel_report(spark, sf001)
    assert found.where("files < 1 or bytes < 1").isEmpty()
    assert compare(found.drop("files", "bytes"), duck(sf001), reports.STORED_PANEL_CONTENTS_SQL, ["partition"]) > 0
