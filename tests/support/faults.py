"""Fault injection helpers for simulating job crashes and commit conflicts."""

from __future__ import annotations

from pathlib import Path

from formflow.storage.warehouse import TableChange, MicroBatch, Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate a fatal job failure."""


class FailingWarehouse(Warehouse):
    """A warehouse that fails on writes to ``table``. Writes to other tables succeed."""

    def __init__(self, warehouse: Warehouse, table: str):
        super().__init__(warehouse.spark, warehouse.location)
        self.table = table

    def write(self, change: TableChange) -> tuple[list[str], int]:
        if change.table == self.table:
            raise SimulatedCrash(change.table)
        return super().write(change)


class CrashAfterCommitWarehouse(Warehouse):
    """A warehouse that crashes after committing, before the stream can checkpoint the micro-batch."""

    def commit(self, *changes: TableChange, **options):
        super().commit(*changes, **options)
        raise SimulatedCrash("after the commit")


class ConflictOnceWarehouse(Warehouse):
    """A warehouse that simulates a concurrent commit just before its own first commit."""

    overtaken = False

    def commit(self, *changes: TableChange, **options):
        if not self.overtaken:
            self.overtaken = True
            Warehouse(self.spark, self.location).commit(
                micro_batch=MicroBatch("another job", 0)
            )
        return super().commit(*changes, **options)


def snapshot_files(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}
