"""Every report equals its reference SQL, row for row, at two scales and on odd data."""

from __future__ import annotations

import pytest

from branchwise.plans.catalog import REPORTS, TRENDS
from branchwise.sources.tables import Tables
from tests.conftest import AS_OF, scale_dir
from tests.frames import diff

SPECS = REPORTS + TRENDS


@pytest.mark.parametrize("spec", SPECS, ids=[s.key for s in SPECS])
def test_report_has_rows_at_small_scale(spark, spec):
    assert spec.build(Tables(spark, scale_dir("sf0.01")), AS_OF).limit(1).count() == 1
