"""The command line runs reports and applications in the current session."""

import json

from logweir.__main__ import main, start_live
from logweir.operators.offsets import group_positions
from logweir.sources import tables


def test_report_and_single_app(spark, sf0001, capsys):
    assert main(["report", sf0001, "latest_offsets", "--rows", "3"]) == 0
    assert "end_offset" in capsys.readouterr().out
    assert main(["jobs", sf0001, "--app", "student-loader"]) == 0
    assert "name" in capsys.readouterr().out


def test_live_applications_run_side_by_side(spark, sf0001, scratch):
    queries = start_live(spark, sf0001, state=scratch)
    try:
        assert len(queries) > 1 and all(q.isActive for q in queries)
    finally:
        for q in queries:
            q.stop()


def test_an_application_runs_with_a_named_processor(spark, sf0001, capsys):
    name = "logweir.streaming.jobs.EchoToText"
    assert main(["jobs", sf0001, "--app", "student-loader", "--processor", name]) == 0
    assert "process: " in capsys.readouterr().out
