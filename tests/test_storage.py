"""Tests for table storage, scratch directories and archive window replacement."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from edgetally.jobs import compaction, imports
from edgetally.schemas import FACTS_SCHEMA, IMPORTED_FACTS_SCHEMA
from edgetally.sources import archive, table
from edgetally.sources.files import Folder
from edgetally.sources.scratch import ScratchFolder, get_checkpoint_dir
from edgetally.sources.table import Table
from edgetally.sources.versions import ConcurrentWrite, NotPublishedError, Versions
from tests.rows import make_arrow_table, at, fact, facts, sort_rows, values

HISTORY = [
    fact(hour=hour, zone=zone)
    for hour in (-800, -49, -48, -30, -24, -23, -1)
    for zone in (1, 2)
]
LAYOUTS = {
    "monthly": archive.choose_layout(0),
    "daily": archive.DAILY,
    "by hour and zone": archive.choose_layout(10**15),
}


def read_stored_rows(spark, location) -> list[tuple]:
    return values(Table.open(spark, location).read())


def test_missing_archive_raises_and_empty_archive_returns_no_rows(spark, location):
    with pytest.raises(NotPublishedError):
        archive.read_archive(spark, location)
    archive.open_archive(spark, location)
    assert archive.read_archive(spark, location).count() == 0


@pytest.mark.parametrize("layout", LAYOUTS)
def test_replace_window_is_idempotent_and_preserves_other_hours(
    spark, location, layout
):
    archive.import_facts(facts(*HISTORY), location, LAYOUTS[layout])
    batch = [fact("/new", hour=-48), fact("/", 9, hour=-24)]
    expected = sort_rows(
        [*batch, *(row for row in HISTORY if not at(-48) <= row[1] < at(-23))]
    )
    for _ in range(2):
        archive.replace_window(facts(*batch), location, at(-48), at(-23))
        assert read_stored_rows(spark, location) == expected


def test_empty_batch_clears_window_without_rewriting_other_partitions(location):
    original_files = set(
        archive.import_facts(facts(*HISTORY), location).read().inputFiles()
    )
    result_df = archive.replace_window(facts(), location, at(-48), at(-24)).read()
    assert values(result_df) == sort_rows(row for row in HISTORY if row[1].day != 29)
    assert set(result_df.inputFiles()) < original_files


def test_replace_window_creates_missing_archive(spark, location):
    archive.replace_window(facts(fact()), location, at(-1), at(0))
    assert read_stored_rows(spark, location) == [fact()]


@pytest.mark.parametrize(
    ("batch", "fault"),
    [
        ([fact(), fact(requests=2)], "surplus_rows: 1"),
        ([fact(size=None)], "null_rows: 1"),
        ([fact(hour=0), fact(hour=-0.5)], "stray_rows: 2"),
    ],
)
def test_invalid_batch_is_rejected_before_writing(location, batch, fault):
    with pytest.raises(archive.BatchValidationError, match=fault):
        archive.replace_window(facts(*batch), location, at(-4), at(0))
    assert not Path(location).exists()


@pytest.mark.parametrize("window", [(-1.5, 0), (-1, -0.25), (0, 0), (0, -1)])
def test_window_must_be_non_empty_and_hour_aligned(location, window):
    with pytest.raises(ValueError, match="whole hours"):
        archive.replace_window(facts(), location, *map(at, window))


def test_interrupted_write_leaves_table_unchanged_and_can_be_retried(
    spark, location, stop_before_publishing
):
    archive.import_facts(facts(*HISTORY), location)
    stop_before_publishing(location)
    with pytest.raises(InterruptedError):
        archive.replace_window(facts(fact("/new")), location, at(-1), at(0))
    assert read_stored_rows(spark, location) == sort_rows(HISTORY)
    archive.replace_window(facts(fact("/new")), location, at(-1), at(0))
    assert read_stored_rows(spark, location) == sort_rows([*HISTORY[:-2], fact("/new")])


def test_reads_are_snapshot_isolated_and_stale_writes_are_rejected(spark, location):
    writer = archive.import_facts(facts(fact("/old")), location)
    stale_writer = Table.open(spark, location)
    snapshot_df = writer.read()
    writer.overwrite(facts(fact("/first")))
    with pytest.raises(ConcurrentWrite):
        stale_writer.overwrite(facts(fact("/second")))
    assert values(snapshot_df) == [fact("/old")]
    assert read_stored_rows(spark, location) == [fact("/first")]
    superseded_dirs = writer.superseded_folders()
    assert len(superseded_dirs) == 2
    assert not any(
        urlparse(directory).path in file
        for directory in superseded_dirs
        for file in writer.read().inputFiles()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_archive_stats_report_row_count_and_time_range(spark, location, layout):
    assert archive.get_archive_stats(
        archive.open_archive(spark, location, LAYOUTS[layout])
    ) == (0, None, None)
    row_count, min_ts, max_ts = archive.get_archive_stats(
        archive.import_facts(facts(*HISTORY), location)
    )
    assert (row_count, min_ts.astimezone(), max_ts.astimezone()) == (
        len(HISTORY),
        at(-800),
        at(-1),
    )


def test_version_log_opens_without_listing_and_tolerates_stale_or_corrupt_hint(
    spark, location, monkeypatch
):
    version_log = Versions(spark, location)
    for version in range(1, 21):
        version_log.publish({"number": version})
    with monkeypatch.context() as patch:
        patch.delattr(Folder, "find_last")
        assert Versions(spark, location).current == {"number": 20}
    Folder(spark, f"{location}/versions").overwrite_json("newest", 17)
    assert Versions(spark, location).number == 20
    Path(location, "versions", "newest").write_text("")
    assert Versions(spark, location).number == 20


def test_appends_are_compacted_at_max_appends(spark, location, monkeypatch):
    monkeypatch.setattr(table, "MAX_APPENDS", 3)
    archive_table = archive.open_archive(spark, location)
    for zone in range(5):
        archive_table.write(facts(fact(zone=zone)))
    assert read_stored_rows(spark, location) == [fact(zone=zone) for zone in range(5)]
    assert len(archive_table.read().inputFiles()) == 2


def test_imports_single_site_export_as_one_zone(spark, tmp_path, location):
    def import_as_zone_2(*rows: tuple) -> None:
        export_table = make_arrow_table(FACTS_SCHEMA, rows).drop_columns("zone_id")
        pq.write_table(
            export_table.set_column(0, "ts", export_table["ts"].cast("timestamp[us]")),
            tmp_path / "site.parquet",
        )
        archive.import_zone(spark, str(tmp_path / "site.parquet"), 2, location)

    archive.import_facts(facts(*HISTORY), location)
    with pytest.raises(archive.BatchValidationError):
        import_as_zone_2(fact(), fact())
    import_as_zone_2(fact("/new"))
    assert read_stored_rows(spark, location) == sort_rows(
        [*HISTORY[:-1], fact("/new", zone=2)]
    )


def test_location_supports_spaces_and_equals_signs(spark, tmp_path):
    location = str(tmp_path / "team=web" / "the archive")
    archive.import_facts(facts(*HISTORY), location)
    assert read_stored_rows(spark, location) == sort_rows(HISTORY)


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    with ScratchFolder(spark) as outer_scratch:
        outer_df = outer_scratch.materialize(facts(fact()))
        with ScratchFolder(spark) as inner_scratch:
            inner_file = Path(
                urlparse(inner_scratch.materialize(facts(fact())).inputFiles()[0]).path
            )
            assert inner_file.is_relative_to(checkpoint_dir)
        assert not inner_file.exists()
        assert values(outer_df) == [fact()]


def test_scratch_discard_rejects_external_paths(spark):
    with ScratchFolder(spark) as scratch, ScratchFolder(spark) as other_scratch:
        other_df = other_scratch.materialize(facts(fact()))
        for external_path in (
            other_scratch / "",
            scratch / "..",
            other_df.inputFiles()[0],
        ):
            with pytest.raises(ValueError, match="not in this scratch folder"):
                scratch.discard(external_path)
        assert values(other_df) == [fact()]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_reading_archive_window_prunes_partitions(spark, location, layout):
    full_df = archive.import_facts(facts(*HISTORY), location, LAYOUTS[layout]).scan()
    window_df = archive.read_archive(spark, location, (at(-30), at(-24)))
    assert values(window_df.select(facts().columns)) == [
        fact(hour=-30, zone=zone) for zone in (1, 2)
    ]
    assert len(window_df.inputFiles()) <= 2 and len(window_df.inputFiles()) < len(
        full_df.inputFiles()
    )


def test_compaction_merges_completed_days_once_and_reports_expirable_paths(
    spark, stop_before_publishing
):
    scratch = ScratchFolder(spark)
    today = at(0).date()
    location = scratch / "archive"
    archive_table = archive.import_facts(facts(fact(hour=-100)), location)
    for zone in range(3):
        archive_table.write(facts(fact(zone=zone), fact(hour=1, zone=zone)))
    expected_rows = read_stored_rows(spark, location)
    untouched_files = {
        file for file in archive_table.read().inputFiles() if "01-30" not in file
    }

    stop_before_publishing(location)
    with pytest.raises(InterruptedError):
        compaction.compact(spark, location, today)
    assert read_stored_rows(spark, location) == expected_rows
    compact_result = compaction.compact(spark, location, today)
    assert (
        compact_result.merged_partitions,
        compact_result.before.files,
        len(compact_result.expirable),
    ) == (1, 5, 4)
    expire_result = compaction.compact(spark, location, today, expire=scratch.discard)
    assert (
        expire_result.merged_partitions,
        expire_result.after.files,
        expire_result.expirable,
    ) == (0, 2, [])
    assert expire_result.after.bytes < expire_result.before.bytes

    active_files = set(Table.open(spark, location).read().inputFiles())
    assert (
        read_stored_rows(spark, location) == expected_rows
        and untouched_files < active_files
    )
    assert (
        len(list(Path(urlparse(location).path).rglob("*.parquet")))
        == len(active_files)
        == 5
    )


def test_compaction_uses_target_file_size(spark, location):
    archive_table = archive.open_archive(spark, location)
    for batch_index in range(6):
        archive_table.write(
            facts(*(fact(f"/{batch_index}/{row_index}") for row_index in range(30)))
        )
    total_bytes = sum(file.stat().st_size for file in Path(location).rglob("*.parquet"))
    compaction.compact(spark, location, at(0).date(), target_bytes=total_bytes // 2 + 1)
    compacted_df = Table.open(spark, location).read()
    assert (len(compacted_df.inputFiles()), compacted_df.count()) == (2, 180)


def test_import_backfills_missing_hours_and_quarantines_rejected_rows(
    spark, tmp_path, location, stop_before_publishing
):
    source_rows = {
        1: fact("/other"),
        2: fact(None, None, hour=-2, country=None, count=5, interval=0.5, size=None),
        3: fact("/twice", 1, hour=-2),
        9: fact("/twice", 77, hour=-2, interval=0.0),
        10: fact("/twice", hour=-2, count=None),
        11: fact(hour=-2.5),
        12: fact(hour=-2, status=None),
        13: (1, None, *fact()[2:]),
    }
    source_path = tmp_path / "second.parquet"
    pq.write_table(
        make_arrow_table(
            IMPORTED_FACTS_SCHEMA,
            [(row_id, *row) for row_id, row in source_rows.items()],
        ),
        source_path,
    )
    archive.import_facts(facts(fact()), location)
    stop_before_publishing(location)
    with pytest.raises(InterruptedError):
        imports.import_missing_hours(spark, str(source_path), location)
    for _ in range(2):
        imports.import_missing_hours(spark, str(source_path), location)
        normalized_row = fact("", 2, hour=-2, country="", count=5, interval=0.5, size=0)
        assert read_stored_rows(spark, location) == [
            normalized_row,
            fact("/twice", 77, hour=-2),
            fact(),
        ]
        assert dict(
            values(imports.read_quarantined_rows(spark, location), "row_id", "reason")
        ) == {
            1: "hour_in_archive",
            3: "later_row",
            10: "no_count",
            11: "off_the_hour",
            12: "no_status",
            13: "no_time",
        }
        assert imports.read_quarantined_rows(spark, location).count() == 6


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
