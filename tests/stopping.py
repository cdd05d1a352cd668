"""Fault injection helpers for testing batch and streaming crash recovery."""

from pathlib import Path

from stonetrade.storage.tables import TableStore


class Stopped(Exception):
    """Raised to simulate an application crash."""


def fail_before_commit(monkeypatch, table_name):
    """Make the next write to `table_name` fail after writing its data but before committing."""
    original_record = TableStore._record

    def record_or_fail(store, name, commit):
        if name == table_name:
            raise Stopped
        original_record(store, name, commit)

    monkeypatch.setattr(TableStore, "_record", record_or_fail)


def uncommit_last_micro_batch(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    (commits_dir,) = Path(output_dir).rglob("commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
