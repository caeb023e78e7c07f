"""Tests for the value and rule audits, using synthetic tickets and hand-computed expected results."""

from curbstone.models.queries import model_input_legacy
from curbstone.quality import queries
from curbstone.schema import SPELLING_RULES
from tests.support import assert_same_rows, make_delivery, ticket, tuples, write_tables


def test_unparsed_values_are_grouped_by_pattern(spark, tmp_path):
    tickets = [
        ticket(issue_date=text)
        for text in ("2021-07-04", "2021-07-05", "2021-07-05", "7/4/2021", None)
    ]
    tickets.append(ticket(violation_time="1330P"))
    patterns_df = queries.unparsed_value_shapes(
        spark, write_tables(tmp_path, tickets=tickets)
    )
    expected = [
        ("issue_date", "9999-99-99", 3, 2, "2021-07-05"),
        ("violation_time", "9999a", 1, 1, "1330P"),
    ]
    assert_same_rows(tuples(patterns_df), expected)


def test_feed_corrections_use_only_latest_delivery(spark, tmp_path):
    tickets = [
        ticket(vehicle_make=None),
        ticket(fiscal_year=2021, law_section=1),
        ticket(summons_number=2),
    ]
    feed = [
        make_delivery(1, vehicle_year=1),
        make_delivery(2, plate_id=None, street_name="Elm"),
        make_delivery(3, summons_number=9),
    ]
    rows = tuples(
        queries.feed_corrections(
            spark, write_tables(tmp_path, tickets=tickets, ticket_feed=feed)
        )
    )
    expected = [
        ("vehicle_make", 1, 1, 0, 0),
        ("plate_id", 1, 0, 1, 0),
        ("street_name", 1, 0, 0, 1),
    ]
    assert_same_rows([row for row in rows if any(row[2:])], expected)


def test_spelling_rule_audit_reports_status_per_rule(spark, tmp_path):
    cases = [
        ("vehicle_make", "ACM", "ACME", "chained", 1),
        ("vehicle_make", "ACM", "ACME", "repeated", 0),
        ("vehicle_make", "ACM", "APEX", "overruled", 0),
        ("vehicle_make", "ACME", "Acme", "applied", 2),
        ("vehicle_make", "ZED", "Zed", "unused", 0),
        ("paint", "RED", "Red", "ignored", 0),
    ]
    rules = [
        dict(zip(SPELLING_RULES.names, (i, *case))) for i, case in enumerate(cases)
    ]
    data_dir = write_tables(
        tmp_path,
        tickets=[ticket(), ticket(), ticket(vehicle_make="ACM")],
        spelling_rules=rules,
    )
    assert_same_rows(
        tuples(queries.spelling_rule_audit(spark, data_dir)),
        [(i, *case) for i, case in enumerate(cases)],
    )


def test_county_rule_audit_detects_precinct_mismatch(spark, tmp_path):
    tickets = [ticket()] * 3 + [
        ticket(violation_county="BK", violation_precinct=precinct)
        for precinct in (5, 5, 6)
    ]
    audit = queries.county_rule_audit(
        spark, write_tables(tmp_path, tickets=[*tickets, ticket(violation_precinct=0)])
    )
    assert_same_rows(tuples(audit), [("K", "K", "K", 3, 3), ("BK", "B", "K", 3, 2)])


def test_legacy_cleaning_produces_spurious_classes(spark, tmp_path):
    tickets = [
        ticket(violation_county=county)
        for county in ("QNS", "QNS", "QN", "Richmond", "RICHM")
    ]
    labels_df = model_input_legacy(
        spark, write_tables(tmp_path, tickets=tickets)
    ).select("violation_county", "target")
    assert_same_rows(tuples(labels_df), [("QS", 0), ("QS", 0), ("Q", 1), ("Rmond", 2)])
