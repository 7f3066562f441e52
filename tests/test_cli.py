"""Test the CLI end to end, from warehouse setup to daily sign-off. The approver is fictional."""

import json

import pytest

from ringledger.cli import EXIT_FETCH_FAILED, main
from ringledger.plans.refresh import CENTRE_KPIS
from ringledger.schemas import QUEUE_CONFIG, VALIDATION_DAYS
from ringledger.warehouse import Warehouse
from tests.builders import (
    day,
    make_response,
    export_tables,
    make_cdr_page,
    make_api_record,
    make_queue_response,
)
from tests.compare import rows

FEED_RESPONSES = {
    "cdrs": make_cdr_page(
        1, "01-01", [make_api_record("a", "01-01T09:00", caller_name="Ada")]
    ),
    "splits": make_queue_response(1, "en", "01-01", [{"volume": 1}]),
}
QUEUE_LIST = make_response(1, [{"id": "en", "name": "English"}], account_id=1)


def test_daily_workflow_end_to_end(spark, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    landing = tmp_path / "landing"
    for feed, response in FEED_RESPONSES.items():
        (landing / f"feed={feed}").mkdir(parents=True)
        (landing / f"feed={feed}" / "1.json").write_text(
            json.dumps(response, default=str)
        )
    commands = [
        ["setup"],
        ["settings", "--source", export_tables(tmp_path / "settings")],
        ["stream", "collector", "--landing", str(landing)],
        [
            "import-responses",
            "--source",
            export_tables(tmp_path / "lists", queue_lists=[QUEUE_LIST]),
        ],
        ["bootstrap-queues"],
        ["daily", "2024-01-01"],
        ["resume"],
        ["validate"],
        ["sign-off", "2024-01-01", "--role", "ops", "--approver", "lee"],
        ["release"],
        ["refresh"],
        ["load-report", "2024-01-01"],
        ["query", "load_counts", "--dates", "2024-01-01"],
        ["query", "kpi_daily", "--output", str(tmp_path / "report")],
        ["retired", "--keep-versions", "1"],
    ]
    for name, *arguments in commands:
        assert main([name, root, *arguments]) == 0, name
    assert (
        main(["backfill", root, "--dates", "2024-01-02", "2024-01-03"])
        == EXIT_FETCH_FAILED
    )

    output = capsys.readouterr().out
    assert "2024-01-01 loaded clean" in output
    assert "2024-01-03 fetch_failed" in output
    warehouse = Warehouse(spark, root)
    assert rows(warehouse.read(QUEUE_CONFIG), "queue_label") == [("english",)]
    assert rows(warehouse.read(VALIDATION_DAYS), "ops_approver") == [("lee",)]
    for report_df in (
        spark.read.parquet(str(tmp_path / "report")),
        warehouse.read(CENTRE_KPIS.table),
    ):
        assert rows(report_df, "call_date", "kpi3_english") == [(day("01-01"), 1)]


@pytest.mark.parametrize(
    "arguments", [[], ["daily", "here", "yesterday"], ["query", "here", "no"]]
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert "usage: ringledger" in capsys.readouterr().err
