"""Tests that peak Python worker memory does not grow with the number of files per task."""

import random

import pytest

from formflow.plans import flow, ingest, polling
from formflow.sources import inbox, workbooks
from formflow.storage.warehouse import Warehouse
from formflow.streaming.inbox import stream_ingest
from tests.support.tables import START_TIME, write_files
from tests.support.workbooks import build_workbook

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
FILE_COUNT = 200

JOBS = {
    "poll": polling.poll_and_ingest,
    "listing": lambda warehouse, inbox_dir: ingest.ingest_listed(
        warehouse, inbox_dir, inbox.list_inbox(warehouse.spark, inbox_dir)
    ),
    "flow": flow.load_inbox,
    "workbooks": lambda warehouse, inbox_dir: ingest.ingest_folder(
        warehouse.spark, inbox_dir, warehouse.location, route="workbook"
    ),
    "stream": lambda warehouse, inbox_dir: stream_ingest(
        warehouse, inbox_dir
    ).awaitTermination(),
}


@pytest.mark.parametrize("job", JOBS)
def test_files_are_fetched_and_unzipped_in_bounded_batches(
    spark, tmp_path, monkeypatch, job
):
    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 1 << 20:
                raise MemoryError(f"{batch.nbytes} bytes at once")
            yield batch

    original_fetch = inbox._fetch
    original_unzip = workbooks._unzip
    monkeypatch.setattr(
        inbox, "_fetch", lambda *args: check_batch_sizes(original_fetch(*args))
    )
    monkeypatch.setattr(
        workbooks,
        "_unzip",
        lambda names, limit, batches: original_unzip(
            names, limit, check_batch_sizes(batches)
        ),
    )
    # Embed a synthetic image of random data so each workbook is about 30 KB compressed.
    content = build_workbook(
        {"Sheet": {"B2": 1}},
        parts={"xl/media/image1.png": random.Random(0).randbytes(30_000).hex()},
    )
    inbox_dir = write_files(
        tmp_path / "inbox",
        [(f"{index}.xlsx", START_TIME, content) for index in range(FILE_COUNT)],
    )
    original_batch_bytes = spark.conf.get(ARROW_BATCH_BYTES_CONF)
    JOBS[job](Warehouse(spark, tmp_path / "warehouse"), inbox_dir)
    assert (
        Warehouse(spark, tmp_path / "warehouse").read("staged_sheets").count()
        == FILE_COUNT
    )
    assert spark.conf.get(ARROW_BATCH_BYTES_CONF) == original_batch_bytes
