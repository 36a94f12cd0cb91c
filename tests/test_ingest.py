import json
from datetime import timedelta
from pathlib import Path

import pytest

from formflow.plans import archive, flow, ingest, polling, stored
from formflow.sources.inbox import list_inbox, scan_inbox
from formflow.sources.tables import read_table
from formflow.storage.warehouse import Warehouse
from tests.support import brute_force
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.faults import FailingWarehouse, SimulatedCrash, snapshot_files
from tests.support.plans import recorded_reads, session_without_broadcast_or_coalesce
from tests.support.tables import (
    COVER_WORKBOOK,
    GAS_WORKBOOK,
    LOADED_WORKBOOK,
    START_TIME,
    inbox_rows,
    sha256,
    write_files,
)


@pytest.fixture
def inbox(tmp_path):
    return write_files(tmp_path / "inbox", inbox_rows())


@pytest.fixture
def warehouse(spark, tmp_path, awkward_dir):
    return Warehouse.starting_from(
        spark, awkward_dir, ["file_registry"], tmp_path / "warehouse"
    )


def assert_ingested_once(warehouse, data_dir):
    expected = [
        (
            u.file_path,
            u.hash,
            u.file_name,
            u.energy,
            1,
            len(u.payloads),
            sum(len(items) for _, items in u.payloads),
            1,
        )
        for u in brute_force.read_registered_uploads(data_dir)
    ]
    assert_same_rows(stored.summarise_ingested_files(warehouse), expected)


def test_ingest_folder_registers_stages_and_archives_files(
    spark, tmp_path, inbox, awkward_dir
):
    warehouse = Warehouse.starting_from(
        spark, awkward_dir, ["file_registry", "staged_sheets"], tmp_path / "warehouse"
    )
    before = snapshot_files(Path(inbox))
    report_df = ingest.ingest_folder(
        spark, inbox, warehouse.location, str(tmp_path / "cold")
    )
    warehouse.refresh()
    uploads = brute_force.read_uploads(awkward_dir)
    registered = brute_force.read_registered_uploads(awkward_dir)

    assert_same_rows(
        report_df.select("file_path", "outcome"),
        [(u.file_path, u.outcome) for u in uploads],
    )
    assert {u.outcome for u in uploads} == {
        "registered",
        "duplicate",
        "unsupported",
        "unreadable",
        "empty",
    }
    assert_ingested_once(warehouse, awkward_dir)
    assert snapshot_files(Path(inbox)) == before

    new_files = stored.read_uploaded_files(warehouse).orderBy("id").collect()
    assert [file.file_path for file in new_files] == [
        upload.file_path for upload in registered
    ]
    assert {file.file_events for file in new_files} == {"Processing"}
    assert new_files[0].id > max(
        row["file_id"]
        for row in brute_force.read_table_rows(awkward_dir, "staged_sheets")
    )
    staged = warehouse.read("staged_sheets").orderBy("id").collect()
    assert len({row.id for row in staged}) == len(staged)
    for file, upload in zip(new_files, registered):
        rows = [row for row in staged if row.file_id == file.id]
        payloads = [
            (row.sheet_name, json.loads(row.json_data, parse_int=float)) for row in rows
        ]
        assert json.dumps(payloads, sort_keys=True) == json.dumps(
            upload.payloads, sort_keys=True
        )

    archive_df = warehouse.read("archive")
    expected = [
        (u.file_path, u.outcome, u.content)
        for u in uploads
        if u.outcome in ("registered", "duplicate")
    ]
    assert_same_rows(archive_df.select("file_path", "reason", "content"), expected)
    assert all("/cold/" in path for path in archive_df.inputFiles())
    assert_same_rows(
        archive.filter_archived_uploads(warehouse, scan_inbox(spark, inbox)).select(
            "file_path"
        ),
        [row[:1] for row in expected],
    )


def test_rejected_uploads_match_brute_force(spark, data_dir):
    expected = []
    for upload in brute_force.read_uploads(data_dir):
        if upload.usability != "registered":
            expected.append((upload.file_path, 0, None, upload.usability))
            continue
        tabs = enumerate(upload.sheets or [], start=1)
        expected += [
            (upload.file_path, index, name, "empty_sheet")
            for index, (name, cells) in tabs
            if not cells
        ]
    assert_same_rows(ingest.reject_unusable(spark, data_dir), expected)


def test_ingestion_is_exactly_once_after_crashes(spark, warehouse, awkward_dir):
    objects_df = read_table(spark, awkward_dir, "inbox_objects")
    for table in ("file_registry", "archive"):
        with pytest.raises(SimulatedCrash):
            ingest.ingest_objects(FailingWarehouse(warehouse, table), objects_df)
    warehouse.refresh()
    assert warehouse.read("staged_sheets").isEmpty()

    ingest.ingest_objects(warehouse, objects_df)
    version = warehouse.version
    ingest.ingest_objects(warehouse, objects_df)
    assert warehouse.version == version
    assert_ingested_once(warehouse, awkward_dir)


def test_ingestion_is_exactly_once_without_broadcast_joins(spark, awkward_dir):
    session = session_without_broadcast_or_coalesce(spark)
    warehouse = Warehouse.starting_from(session, awkward_dir, ["file_registry"])
    objects_df = read_table(session, awkward_dir, "inbox_objects")
    ingest.ingest_objects(warehouse, objects_df.filter("file_path LIKE '%.xlsx'"))
    ingest.ingest_objects(warehouse, objects_df)
    assert_ingested_once(warehouse, awkward_dir)
    outcomes = [
        (upload.file_path, upload.outcome)
        for upload in brute_force.read_uploads(awkward_dir)
    ]
    assert_same_rows(
        warehouse.read("intake_log").select("file_path", "outcome"), outcomes
    )


def test_reingests_changed_content_but_ignores_mtime_only_changes(spark, tmp_path):
    inbox = write_files(
        tmp_path / "inbox",
        inbox_rows({"a.xlsx": GAS_WORKBOOK, "b.xlsx": GAS_WORKBOOK, "c.xlsx": b""}),
    )
    ingest.ingest_folder(spark, inbox, str(tmp_path / "warehouse"))
    later = START_TIME + timedelta(days=1)
    write_files(
        tmp_path / "inbox",
        [("a.xlsx", later, COVER_WORKBOOK), ("b.xlsx", later, GAS_WORKBOOK)],
    )
    report_df = ingest.ingest_folder(spark, inbox, str(tmp_path / "warehouse"))
    assert_same_rows(
        report_df.select("file_path", "hash", "file_id"),
        [("a.xlsx", sha256(COVER_WORKBOOK), 3)],
    )


def test_each_object_is_archived_or_remains_in_inbox(spark, tmp_path, data_dir):
    uploads = brute_force.read_uploads(data_dir)
    archived = [u for u in uploads if u.outcome in ("registered", "duplicate")]
    expected = [
        (u.file_path, u.file_name, u.outcome, len(u.content), u.hash) for u in archived
    ]
    for _ in range(2):
        assert_same_rows(
            archive.archive_inbox(spark, data_dir, str(tmp_path)), expected
        )
    remaining_df = Warehouse(spark, tmp_path).read("inbox_objects").select("file_path")
    assert_same_rows(
        remaining_df, [(u.file_path,) for u in uploads if u not in archived]
    )


def test_poll_archives_duplicates_requests_ingestion_and_advances_cursor(
    spark, tmp_path, warehouse
):
    objects = {
        "old, one.xlsx": COVER_WORKBOOK,
        "new.xlsx": GAS_WORKBOOK,
        "x": LOADED_WORKBOOK,
    }
    inbox = write_files(tmp_path / "inbox", inbox_rows(objects))
    listings_df = spark.sql(
        "VALUES (1, 'new.xlsx'), (2, 'old, one.xlsx'), (2, 'old, one.xlsx'), (2, 'gone') AS l (polled_at, file_path)"
    )
    polling.resume_from_listings(warehouse, listings_df)

    actions = dict(
        to_sorted_rows(polling.poll(warehouse, inbox, keep_listing=True).drop("hash"))
    )
    assert actions == {"old, one.xlsx": "wait", "new.xlsx": "ingest", "x": "archive"}
    assert_same_rows(
        warehouse.read("inbox_cursor"), [("old, one.xlsx",), ("new.xlsx",)]
    )
    assert_same_rows(
        warehouse.read("archive").select("file_path", "content"),
        [("x", LOADED_WORKBOOK)],
    )
    expected_listing = [
        (path, len(content), sha256(content)) for path, content in objects.items()
    ]
    assert_same_rows(
        warehouse.read("inbox_listings").drop("polled_at"), expected_listing
    )

    version = warehouse.version
    with recorded_reads() as folders:
        assert dict(to_sorted_rows(polling.poll(warehouse, inbox).drop("hash"))) == {
            **actions,
            "new.xlsx": "wait",
        }
    assert warehouse.version == version and [folder.base for folder in folders] == [
        f"{warehouse.location}/last_poll"
    ]
    ingested_df = polling.ingest_requested(warehouse, inbox).rows("intake_log")
    registered = [("new.xlsx", "registered"), ("old, one.xlsx", "registered")]
    assert_same_rows(ingested_df.select("file_path", "outcome"), registered)


def test_load_inbox_populates_fact_tables_idempotently(
    spark, warehouse, inbox, awkward_dir
):
    flow.load_inbox(warehouse, inbox)
    version = warehouse.version
    assert flow.load_inbox(warehouse, inbox).isEmpty()
    assert warehouse.version == version

    layouts = brute_force.read_table_rows(awkward_dir, "form_layouts")
    registered = brute_force.read_registered_uploads(awkward_dir)
    facts = [
        (u.file_path, *fact[:3], "2024", fact[3])
        for u in registered
        for fact in u.monthly_facts(layouts)
    ]
    assert_same_rows(stored.read_facts_with_paths(warehouse), facts)
    statuses = [
        (u.file_path, "Success" if u.sheets else "Processing") for u in registered
    ]
    assert_same_rows(
        stored.read_uploaded_files(warehouse).select("file_path", "file_events"),
        statuses,
    )
    grid_df = warehouse.read("grid_level_history")
    assert grid_df.count() == 3 * 14
    assert_same_rows(
        grid_df.select("ckey", "endverbraucher_wv", "einspeiser")
        .dropna(thresh=2)
        .distinct(),
        [
            ("B.2.8.1", "12500000", None),
            ("B.2.8.7", None, "12345678.91"),
            ("B.2.9.7", "true", None),
        ],
    )


def test_skips_duplicates_even_before_original_is_transformed(
    spark, tmp_path, warehouse
):
    rows = inbox_rows(
        {
            "b.xlsx": GAS_WORKBOOK,
            "a.xlsx": GAS_WORKBOOK,
            "cut.xlsx": b"x",
            "cut too.xlsx": b"x",
            "c.xlsx": GAS_WORKBOOK,
        }
    )
    for batch in (rows[:-1], rows[-1:]):
        inbox = write_files(tmp_path / "inbox", batch)
        ingest.ingest_listed(
            warehouse, inbox, list_inbox(spark, inbox), skip_copies=True
        )
    outcomes = [
        row.outcome
        for row in warehouse.read("intake_log").orderBy("modified_at").collect()
    ]
    assert outcomes == [
        "registered",
        "duplicate",
        "unreadable",
        "unreadable",
        "duplicate",
    ]
    assert warehouse.read("archive").count() == 3


def test_loading_empty_inbox_is_a_noop(spark, tmp_path, warehouse):
    version = warehouse.version
    assert flow.load_inbox(warehouse, write_files(tmp_path / "inbox", [])).isEmpty()
    assert warehouse.version == version
