"""Current state from change events: keys, winners, deletes, versions, typing."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from supplyledger.plans.staging import STAGING_SPECS, all_winners, build_staging, staging_from_winners

from .events import FACILITIES, MEMBERS, ORDERABLES, PERIODS, REASONS, REQUISITIONS, T0, event, log_frame, uid


def both_ways(log, name):
    """The staging table built per table and from the one-pass ranking; they must agree."""
    spec = STAGING_SPECS[name]
    single = build_staging(log, spec)
    shared = staging_from_winners(all_winners(log), spec)
    a = sorted(map(tuple, single.collect()))
    b = sorted(map(tuple, shared.collect()))
    assert a == b
    return {r[0]: r for r in single.collect()}


def facility(n, **fields):
    return {"id": uid(n), "code": f"F{n}", "name": f"Facility {n}", "active": True, "enabled": True, **fields}


def test_update_delete_recreate_and_keyless(spark):
    rows = [
        event(FACILITIES, "c", 1, facility(1)),
        event(FACILITIES, "u", 2, facility(1, name="Renamed")),
        event(FACILITIES, "c", 1, facility(2)),
        event(FACILITIES, "d", 2, before={"id": uid(2)}),
        event(FACILITIES, "c", 1, facility(3)),
        event(FACILITIES, "d", 2, before={"id": uid(3)}),
        event(FACILITIES, "c", 3, facility(3, name="Back")),
        event(FACILITIES, "d", 5, before={"id": uid(4)}),
        event(FACILITIES, "c", 1, {"code": "no key"}),
        event(FACILITIES, "c", 1, {"id": "", "code": "empty key"}),
        event(FACILITIES, "c", 1, {"id": "n/a", "code": "bad key"}),
    ]
    state = both_ways(log_frame(spark, rows), "stg_facilities")
    assert set(state) == {uid(1), uid(3)}
    assert state[uid(1)]["name"] == "Renamed"
    assert state[uid(3)]["name"] == "Back"


def test_commit_time_beats_ingest_order_and_ties_go_to_later_ingest(spark):
    late = T0 + timedelta(days=30)
    rows = [
        event(FACILITIES, "u", 10, facility(1, name="newer commit")),
        event(FACILITIES, "u", 5, facility(1, name="older commit, landed late"), ingested=late),
        event(FACILITIES, "u", 7, facility(2, name="first landing"), ingested=T0),
        event(FACILITIES, "u", 7, facility(2, name="second landing"), ingested=T0 + timedelta(seconds=1)),
    ]
    state = both_ways(log_frame(spark, rows), "stg_facilities")
    assert state[uid(1)]["name"] == "newer commit"
    assert state[uid(2)]["name"] == "second landing"


def test_keys_are_trimmed_and_lower_cased_and_duplicates_do_not_matter(spark):
    upper = uid(1).upper()
    rows = [event(FACILITIES, "c", 1, facility(1, id=f"  {upper} ", geographiczoneid=uid(9).upper()))] * 3
    state = both_ways(log_frame(spark, rows), "stg_facilities")
    assert list(state) == [uid(1)]
    assert state[uid(1)]["geographic_zone_id"] == uid(9)


def test_missing_fields_take_defaults(spark):
    rows = [event(FACILITIES, "c", 1, {"id": uid(1), "typeid": "n/a", "operatedbyid": ""})]
    row = both_ways(log_frame(spark, rows), "stg_facilities")[uid(1)]
    assert (row["code"], row["name"], row["active"], row["enabled"], row["lmis_accessible"]) == ("", "", False, False, False)
    assert row["type_id"] is None and row["operated_by_id"] is None and row["geographic_zone_id"] is None


def test_highest_version_wins_before_time(spark):
    def product(version, name):
        return {"id": uid(1), "code": "P1", "fullproductname": name, "versionnumber": version}

    rows = [
        event(ORDERABLES, "c", 1, product(1, "v1")),
        event(ORDERABLES, "c", 2, product(2, "v2")),
        event(ORDERABLES, "u", 3, product(1, "later edit of v1")),
        event(ORDERABLES, "d", 4, before={"id": uid(1)}),
    ]
    state = both_ways(log_frame(spark, rows), "stg_orderables")
    assert state[uid(1)]["full_product_name"] == "v2"
    assert state[uid(1)]["version_number"] == 2


@pytest.mark.parametrize("before_has_reason, present", [(True, False), (False, True)])
def test_reason_delete_depends_on_reason_id_in_before(spark, before_has_reason, present):
    reason = uid(50)
    rows = [
        event(REASONS, "c", 1, {"id": uid(1), "reasonid": reason, "name": "Damaged", "reasontype": "DEBIT"}),
        event(REASONS, "c", 2, {"id": uid(2), "reasonid": reason, "name": "Damaged", "reasontype": "DEBIT"}),
    ]
    before = {"id": uid(2), "reasonid": reason} if before_has_reason else {"id": uid(2)}
    rows.append(event(REASONS, "d", 3, before=before))
    state = both_ways(log_frame(spark, rows), "stg_stock_adjustment_reasons")
    assert (reason in state) is present


def test_composite_key_parts_fall_back_separately_and_must_both_be_valid(spark):
    rows = [
        event(MEMBERS, "c", 1, {"requisitiongroupid": uid(1), "facilityid": uid(2)}),
        event(MEMBERS, "c", 1, {"requisitiongroupid": uid(3), "facilityid": ""}),
        event(MEMBERS, "c", 1, {"requisitiongroupid": uid(4), "facilityid": uid(5)}),
        event(MEMBERS, "d", 2, before={"requisitiongroupid": uid(4), "facilityid": uid(5)}),
    ]
    log = log_frame(spark, rows)
    for df in (build_staging(log, STAGING_SPECS["stg_requisition_group_members"]),
               staging_from_winners(all_winners(log), STAGING_SPECS["stg_requisition_group_members"])):
        assert [tuple(r) for r in df.collect()] == [(uid(1), uid(2))]


def test_dates_from_epoch_days_and_iso_text_agree(spark):
    rows = [
        event(PERIODS, "c", 1, {"id": uid(1), "name": "Jan", "startdate": 19723, "enddate": "19753"}),
        event(PERIODS, "r", 1, {"id": uid(2), "name": "Jan", "startdate": "2024-01-01", "enddate": "2024-01-31"}),
        event(PERIODS, "r", 1, {"id": uid(3), "name": "Bad", "startdate": "01/01/2024", "enddate": None}),
    ]
    state = both_ways(log_frame(spark, rows), "stg_processing_periods")
    assert state[uid(1)]["start_date"] == state[uid(2)]["start_date"] == date(2024, 1, 1)
    assert state[uid(1)]["end_date"] == state[uid(2)]["end_date"] == date(2024, 1, 31)
    assert state[uid(3)]["start_date"] is None and state[uid(3)]["end_date"] is None


def test_timestamps_with_zone_or_offset_are_utc_whole_seconds(spark):
    rows = [
        event(REQUISITIONS, "c", 1, {"id": uid(1), "createddate": "2025-03-01T10:00:00.987Z", "modifieddate": "2025-03-01T12:30:00+02:00"}),
        event(REQUISITIONS, "c", 1, {"id": uid(2), "createddate": "not a time", "numberofmonthsinperiod": "3"}),
    ]
    state = both_ways(log_frame(spark, rows), "stg_requisitions")
    assert state[uid(1)]["created_date"] == datetime(2025, 3, 1, 10, 0, 0)
    assert state[uid(1)]["modified_date"] == datetime(2025, 3, 1, 10, 30, 0)
    assert state[uid(2)]["created_date"] is None
    assert state[uid(2)]["number_of_months_in_period"] == 3
    assert state[uid(1)]["_cdc_op"] == "c" and state[uid(1)]["_cdc_ts_ms"] == 1
