"""The adjustments mart kept current equals one built from the whole log."""

import pytest

from supplyledger import jobs
from tests.conftest import data_dir

COLUMNS = [
    "adjustment_id", "line_item_id", "requisition_id", "requisition_created_date", "status_change_status",
    "status_change_date", "reason_id", "reason_name", "reason_type", "adjustment_quantity", "signed_quantity", "_cdc_ts",
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_incremental_adjustments_equal_full_build(spark, tables):
    kept = jobs.incremental_adjustments(spark, data_dir(tables))
    assert kept.columns == COLUMNS
    full = jobs.mart_adjustments(spark, data_dir(tables)).select(*COLUMNS)
    assert full.count() > 0
    assert kept.exceptAll(full).count() == 0
    assert full.exceptAll(kept).count() == 0
