"""The requirement's own eight-line sample, end to end, compared as exact text."""

from __future__ import annotations

from plantwatch.plans import queries as Q

SAMPLE = [
    "T1,2020-01-30 19:00:00,25;",
    "T1,2020-01-30 19:00:01,22;",
    "T1,2020-01-30 19:00:02,29;",
    "Q1,2020-01-30 19:30:10,AB:37.8,AE:100,CE:0.11;",
    "Q1,2020-01-30 19:30:20,AB:48.9,AE:100,CE:0.11;",
    "Q1,2020-01-30 19:30:25,AB:37.8,AE:100,CE:0.11;",
    "Q1,2020-01-30 19:30:32,AB:48.9,AE:101,CE:0.11;",
    "Q1,2020-01-30 19:30:40,AB:49.9,AE:103,CE:0.11;",
]

EXPECTED_REPORT = [
    "输出：",
    "异常检测结果：",
    "T1,2020-01-30 19:00:02,29; 温度过高",
    "Q1,2020-01-30 19:30:32,酸度:48.9 第一次酸度过高",
    "Q1,2020-01-30 19:30:40,酸度:49.9 第二次酸度过高",
    "报表结果：",
    "温度：2020-01-30 25.33",
]


def test_spec_report_matches_the_requirement(spark, tables):
    root = tables(SAMPLE)
    rows = Q.spec_alert_report(spark, root).orderBy("section", "rank").collect()
    assert [r.line for r in rows] == EXPECTED_REPORT
    assert [(r.section, r.rank) for r in rows] == [(0, 1), (0, 2), (1, 1), (2, 1), (2, 2), (3, 0), (3, 1)]


def test_block_rules_agree_on_the_sample(spark, tables):
    root = tables(SAMPLE, sensors=[("T1", True), ("Q1", True)])
    lines = Q.block_rule_report_mixed_log(spark, root).orderBy("emit_seq", "line_order").collect()
    assert [(r.emit_seq, r.line_order, r.line) for r in lines] == [
        (3, 1, "T1,2020-01-30 19:00:02,29;温度过高"),
        (8, 1, "Q1,2020-01-30 19:30:32,酸度:48.9 第一次酸度过高"),
        (8, 2, "Q1,2020-01-30 19:30:40,酸度:49.9 第二次酸度过高"),
        (8, 3, "温度：2020-01-30 25.33"),
    ]


def test_two_feeds_give_the_same_block_output(spark, tables):
    temperature = [(i + 1, "T1", line.split(",")[1], line.split(",")[2].rstrip(";"))
                   for i, line in enumerate(SAMPLE[:3])]
    oil = [(i + 4, "Q1", line.split(",", 2)[1], line.split(",", 2)[2].rstrip(";"))
           for i, line in enumerate(SAMPLE[3:])]
    root = tables([], temperature=temperature, oil=oil)
    lines = [r.line for r in Q.block_rule_report_two_feeds(spark, root)
             .orderBy("emit_seq", "line_order").collect()]
    assert lines == [
        "T1,2020-01-30 19:00:02,29;温度过高",
        "Q1,2020-01-30 19:30:32,酸度:48.9 第一次酸度过高",
        "Q1,2020-01-30 19:30:40,酸度:49.9 第二次酸度过高",
        "温度：2020-01-30 25.33",
    ]


def test_daily_report_line(spark, tables):
    rows = Q.daily_temperature_report(spark, tables(SAMPLE)).collect()
    assert len(rows) == 1
    assert rows[0].n == 3
    assert rows[0].line == "温度：2020-01-30 25.33"
    assert abs(rows[0].mean - 76 / 3) < 1e-12
