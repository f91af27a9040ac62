"""Short series that separate the written rules from the count-block rules."""

from __future__ import annotations

import pytest

from plantwatch.plans import queries as Q

from builders import series_lines


def positions(alert_rows, seqs_by_position):
    lookup = {s: i + 1 for i, s in enumerate(seqs_by_position)}
    return sorted((lookup[r.seq], r.direction) for r in alert_rows)


TEMPERATURE_CASES = {
    # name: (values, written rule, block rule, block rule with stall)
    "golden": ("25 22 29", [(3, "high")], [3], [3]),
    "low": ("25 25 10", [(3, "low")], [], []),
    "mid_block": ("20 40 20", [(2, "high"), (3, "low")], [], []),
    "tie_5": ("20 20 25", [], [3], [3]),
    "tie_3": ("20 21 25", [], [], []),
    "stall": ("20 20 20 20 20 40", [(6, "high")], [6], []),
    "two_blocks": ("20 20 30 20 20 40", [(3, "high"), (6, "high")], [3, 6], [3, 6]),
    "partial": ("20 40", [(2, "high")], [], []),
    "fraction": ("27.65 27.70 35.10", [(3, "high")], [3], [3]),
}


@pytest.mark.parametrize("case", sorted(TEMPERATURE_CASES))
def test_temperature_cases(spark, tables, case):
    values, written, block, stalled = TEMPERATURE_CASES[case]
    root = tables(series_lines("T1", values.split()))
    seqs = list(range(1, len(values.split()) + 1))
    assert positions(Q.temperature_deviation_alerts(spark, root).collect(), seqs) == written
    assert [p for p, _ in positions(Q.block_temperature_alerts(spark, root).collect(), seqs)] == block
    assert [p for p, _ in positions(Q.block_temperature_alerts_stalled(spark, root).collect(),
                                    seqs)] == stalled


def test_midnight_starts_a_new_day(spark, tables):
    lines = (series_lines("T1", [20, 20], day="2020-01-30", start_second=4 * 3600 + 59 * 60 + 58)
             + series_lines("T1", [40], day="2020-01-31", start_second=0))
    root = tables(lines)
    assert Q.temperature_deviation_alerts(spark, root).count() == 0
    assert [r.seq for r in Q.block_temperature_alerts(spark, root).collect()] == [3]
    means = {str(r.day): r.mean for r in Q.daily_mean_temperature(spark, root).collect()}
    assert means == {"2020-01-30": 20.0, "2020-01-31": 40.0}


OIL_CASES = {
    # name: (values, written-rule matches, block-rule matches), a match being (first, second)
    "golden_ab": ("37.8 48.9 37.8 48.9 49.9", [(4, 5)], [(4, 5)]),
    "golden_ae": ("100 100 100 101 103", [], []),
    "lone_spike": ("100 150 100 100 100", [], []),
    "small_rise": ("100 102 102 100 100", [], [(2, 3)]),
    "tie_10": ("100 110 110 100 100", [], [(2, 3)]),
    "anchor": ("100 150 120 100 100", [(2, 3)], [(2, 3)]),
    "overlap": ("100 120 150 200 200", [(2, 3), (3, 4), (4, 5)], [(2, 3), (3, 4), (4, 5)]),
    "cross_block": ("100 100 100 100 120 120 100 100 100 100", [(5, 6)], []),
    "partial": ("100 120 120", [(2, 3)], []),
    "double_tie": ("1.7 1.717 1.717 1.7 1.7", [], [(2, 3)]),
    "negative": ("-10 -10 -10 -10 -10", [(2, 3), (3, 4), (4, 5)], [(2, 3), (3, 4), (4, 5)]),
}


def matches_of(alerts):
    by_match = {}
    for r in alerts:
        by_match.setdefault((r.metric, r.anchor_seq), {})[r.ordinal] = r.seq
    return sorted((m[1], m[2]) for m in by_match.values())


@pytest.mark.parametrize("case", sorted(OIL_CASES))
def test_oil_cases(spark, tables, case):
    values, written, block = OIL_CASES[case]
    payloads = [f"AB:{v},AE:5,CE:1" for v in values.split()]
    root = tables(series_lines("Q1", payloads))
    spec = [r for r in Q.rise_alerts(spark, root).collect() if r.metric == "AB"]
    assert matches_of(spec) == written
    blocks = [r for r in Q.block_rise_alerts(spark, root).collect() if r.metric == "AB"]
    assert matches_of(blocks) == block


def test_overlap_yields_six_alerts(spark, tables):
    payloads = [f"AB:{v}" for v in "100 120 150 200 200".split()]
    alerts = Q.rise_alerts(spark, tables(series_lines("Q1", payloads))).collect()
    assert len(alerts) == 6
    assert sorted((r.anchor_seq, r.ordinal, r.seq) for r in alerts) == [
        (1, 1, 2), (1, 2, 3), (2, 1, 3), (2, 2, 4), (3, 1, 4), (3, 2, 5)]
    assert all(r.direction == "high" and r.rule == "rise" for r in alerts)


def test_block_alert_values_are_doubles_of_the_text(spark, tables):
    payloads = [f"AE:{v}" for v in "100 102 102 100 100".split()]
    root = tables(series_lines("Q1", payloads))
    lines = sorted(r.line for r in Q.render_block_oil_alerts(spark, root).collect())
    assert lines == ["Q1,2020-01-30 19:00:01,粘稠度:102.0 第一次粘稠度过高",
                     "Q1,2020-01-30 19:00:02,粘稠度:102.0 第二次粘稠度过高"]


def test_missing_metric_keeps_its_own_time(spark, tables):
    payloads = ["AB:100,CE:1", "CE:1", "AB:120,CE:1", "AB:130,CE:1"]
    alerts = Q.rise_alerts(spark, tables(series_lines("Q1", payloads))).collect()
    assert sorted((r.seq, r.ordinal) for r in alerts) == [(3, 1), (4, 2)]
