"""Test archiving of files consumed by streaming jobs. All call records are synthetic."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import StreamingQueryException

from ringledger.cli import main
from ringledger.schemas import RAW_CDRS
from ringledger.streaming import boards
from ringledger.streaming.batches import Inbox
from ringledger.streaming.consumed import list_consumed_files, reset_checkpoint
from ringledger.streaming.replay import run_to_completion
from ringledger.warehouse import catalog
from tests.builders import make_call, write_landing_file, make_warehouse
from tests.compare import rows


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    """Create a landing directory with one call record and a space in its path."""
    inbox = Inbox(str(tmp_path / "landed files"), make_warehouse(spark, tmp_path))
    write_landing_file(inbox.folder, RAW_CDRS, [make_call("first", "01-01 09:00")])
    return inbox


def test_calls_are_counted_once_across_archiving_and_checkpoint_reset(
    inbox, tmp_path, capsys
):
    arguments = [inbox.warehouse.root.path, "hourly-kpis", "--landing", inbox.folder]
    main(["stream", *arguments])
    write_landing_file(inbox.folder, RAW_CDRS, [make_call("waiting", "01-01 09:00")])
    with pytest.raises(FileExistsError, match="archive it first"):
        main(["forget", *arguments])

    main(["consumed", *arguments])
    (uri,) = capsys.readouterr().out.splitlines()
    Path(unquote(urlparse(uri).path)).rename(tmp_path / "archived.parquet")
    main(["forget", *arguments])
    assert list_consumed_files(inbox, "hourly_kpis").isEmpty()
    main(["stream", *arguments])
    assert rows(inbox.warehouse.read(boards.HOURLY_KPIS), "incoming") == [(2,)]


def test_file_is_consumed_only_after_all_specified_jobs_process_it(inbox):
    run_to_completion(inbox, boards.start_reconciliation)
    assert list_consumed_files(inbox, "reconciliation").count() == 1
    assert list_consumed_files(inbox, "reconciliation", "hourly_kpis").isEmpty()


def test_files_remain_unconsumed_when_batch_fails_after_publishing(inbox, monkeypatch):
    def simulate_crash(*args):
        raise ConnectionError("the job was killed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(catalog, "sync", simulate_crash)
        run_to_completion(inbox, boards.start_hourly_kpis)
    assert list_consumed_files(inbox, "hourly_kpis").isEmpty()
    with pytest.raises(FileExistsError):
        reset_checkpoint(inbox, "hourly_kpis")
