"""Streams must reach the batch result in any order of arrival, and across stops and restarts."""

import os
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from simmerpot.plans import deliveries, loads, streams
from simmerpot.plans.cross_check import cross_check_sql
from simmerpot.sources.json_lines import stream_lines
from simmerpot.sources.tables import SCHEMAS, read_terms, stream_updates
from simmerpot.streaming.daily_load import (
    read_load_report,
    read_loaded_files,
    start_load,
)
from simmerpot.streaming.error_alerts import read_alerts, read_hours, start_alerts
from simmerpot.streaming.error_fixes import read_fixes, start_fix_matching
from simmerpot.streaming.error_incidents import read_incidents, start_incidents
from simmerpot.streaming.ingredient_feed import read_feed, start_feed
from simmerpot.streaming.live_report import read_live_report, start_live_report
from simmerpot.streaming.term_trends import read_trends, start_trends
from tests.support import (
    make_arrow_table,
    assert_rows,
    at,
    read_table,
    collect_rows,
    run_sql,
    write_lines,
)

UPDATE_JOBS = {
    streams.stream_ingredient_feed: (start_feed, read_feed),
    streams.stream_live_report: (start_live_report, read_live_report),
    streams.stream_error_alerts: (start_alerts, read_hours),
    streams.stream_error_incidents: (start_incidents, read_incidents),
    streams.stream_error_fixes: (start_fix_matching, read_fixes),
    streams.stream_term_trends: (start_trends, read_trends),
}


def expected(query, data_dir) -> Counter:
    return collect_rows(run_sql(cross_check_sql(query), data_dir))


def write_updates(data_dir: Path, updates: list[dict]) -> None:
    folder = data_dir / "recipe_updates.parquet"
    folder.mkdir(exist_ok=True)
    path = folder / f"{len(list(folder.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(updates, SCHEMAS["recipe_updates"]), path)


def delete_commit(folder: Path, batch_id: int) -> None:
    """Leave things as a stop would that came after a batch's output but before its commit."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (folder / "checkpoint" / "commits" / name).unlink()


def make_site_updates(first_id: int, cook: str, *minutes: float) -> list[dict]:
    return [
        {
            "update_id": first_id + i,
            "site": "s",
            "fetched_at": at(minutes=minute),
            "cooktime": cook,
        }
        for i, minute in enumerate(minutes)
    ]


@pytest.mark.parametrize("query", UPDATE_JOBS, ids=lambda query: query.__name__)
def test_shuffled_batches_and_a_replay_give_the_batch_result(
    spark, awkward_dir, tmp_path, query
):
    start, read = UPDATE_JOBS[query]
    terms = [read_terms(spark, awkward_dir)] if start is start_trends else []
    feed = read_table(awkward_dir, "recipe_updates")
    folder = tmp_path / "job"

    def catch_up() -> None:
        updates = stream_updates(spark, str(tmp_path), files_per_batch=1)
        start(updates, *terms, str(folder)).awaitTermination()

    write_updates(tmp_path, feed[:200])
    write_updates(tmp_path, feed[200:450])
    catch_up()
    delete_commit(folder, 1)
    write_updates(tmp_path, feed[400:] + feed[:20])
    catch_up()

    assert collect_rows(read(spark, str(folder))) == expected(query, awkward_dir)


def make_page_version(
    update_id: int, url: str | None, hour: int, cook: str | None, **more
) -> dict:
    fetched_at = at(hours=hour)
    return {
        "update_id": update_id,
        "url": url,
        "fetched_at": fetched_at,
        "cooktime": cook,
    } | more


def catch_up_live_report(spark, data_dir: Path):
    updates = stream_updates(spark, str(data_dir), files_per_batch=1)
    query = start_live_report(updates, str(data_dir / "job"))
    query.awaitTermination()
    return query


def test_the_live_report_makes_no_python_call_per_url(spark, tmp_path, capsys):
    write_updates(tmp_path, [make_page_version(0, "a", 0, "PT5M")])
    catch_up_live_report(spark, tmp_path).explain()
    plan = capsys.readouterr().out
    assert "FileScan parquet" in plan
    assert "FlatMapGroups" not in plan


def test_odd_updates_move_the_live_report_across_restarts(spark, tmp_path):
    def report_after(*updates: dict):
        write_updates(tmp_path, list(updates))
        catch_up_live_report(spark, tmp_path)
        return read_live_report(spark, str(tmp_path / "job"))

    unplaced = [
        make_page_version(0, None, 9, "PT1M"),
        make_page_version(1, "", 9, "PT1M"),
    ]
    unplaced.append(make_page_version(2, "a", 9, "PT1M", fetched_at=None))
    assert_rows(report_after(*unplaced))

    stew = make_page_version(5, "a", 2, "PT2H", ingredients="Beef")
    gone = make_page_version(6, "b", 2, None, is_deleted=True)
    both = [("easy", 1, 0, 0.0), ("hard", 1, 1, 120.0)]
    assert_rows(
        report_after(stew, stew, gone, make_page_version(7, "c", 2, None)), *both
    )
    assert_rows(report_after(), *both)
    assert_rows(
        report_after(
            stew,
            make_page_version(4, "a", 2, "PT1M"),
            make_page_version(8, "b", 1, "PT1M"),
        ),
        *both,
    )

    edits = [
        make_page_version(9, "a", 2, "PT40M"),
        make_page_version(3, "b", 3, "PT45M"),
    ]
    assert_rows(report_after(*edits), both[0], ("medium", 2, 0, 42.5))
    assert stored_count(spark, tmp_path / "job" / "pages" / "changes" / "batch=4") == 2
    assert_rows(
        report_after(make_page_version(10, "c", 3, None, is_deleted=True)),
        ("medium", 2, 0, 42.5),
    )


def test_the_live_report_survives_a_stop_just_before_its_pages_are_compacted(
    spark, tmp_path
):
    folder = tmp_path / "job"
    for number in range(15):
        write_updates(
            tmp_path,
            [make_page_version(number, "ab"[number % 2], number, f"PT{number}M")],
        )
    catch_up_live_report(spark, tmp_path)
    write_updates(tmp_path, [make_page_version(15, "b", 15, "PT2H")])
    catch_up_live_report(spark, tmp_path)
    delete_commit(folder, 15)
    (folder / "report" / "batch=15" / "_SUCCESS").unlink()
    write_updates(tmp_path, [make_page_version(16, "a", 16, "PT40M")])
    catch_up_live_report(spark, tmp_path)

    report = read_live_report(spark, str(folder))
    assert_rows(report, ("medium", 1, 0, 40.0), ("hard", 1, 0, 120.0))
    assert stored_count(spark, folder / "pages" / "snapshots" / "batch=15") == 2


def test_late_sound_updates_clear_an_alert(spark, tmp_path):
    folder = str(tmp_path / "job")
    write_updates(tmp_path, make_site_updates(0, "junk", 0, 1, 59.9, 60, 61, 62))
    start_alerts(stream_updates(spark, str(tmp_path)), folder).awaitTermination()
    second_hour = ("s", at(hours=1), 3, 3, True)
    assert_rows(read_alerts(spark, folder), ("s", at(), 3, 3, True), second_hour)

    write_updates(tmp_path, make_site_updates(10, "PT5M", 5, 6, 7))
    start_alerts(stream_updates(spark, str(tmp_path)), folder).awaitTermination()
    assert_rows(read_alerts(spark, folder), second_hour)


def test_a_late_error_joins_two_incidents_of_a_running_stream(spark, tmp_path):
    folder = str(tmp_path / "job")
    write_updates(tmp_path, make_site_updates(0, "junk", 0, 60))
    query = start_incidents(
        stream_updates(spark, str(tmp_path)), folder, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert read_incidents(spark, folder).count() == 2
        write_updates(tmp_path, make_site_updates(2, "junk", 30))
        query.processAllAvailable()
    finally:
        query.stop()

    assert_rows(read_incidents(spark, folder), ("s", at(), at(minutes=60), 3))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def write_landing_files(folder: Path, lines: list[dict]) -> None:
    """Write archived lines as their files, each with its time of landing as its time stamp."""
    for name in {line["file_name"] for line in lines}:
        own = [line for line in lines if line["file_name"] == name]
        write_lines(folder / name, *(line["line_text"] for line in own))
        os.utime(folder / name, (0, own[0]["landed_at"].timestamp()))


def run_in_two_parts(spark, start, data_dir: str, tmp_path: Path) -> Path:
    """The newest files come first, the first run is cut short, and much older files follow."""
    lines = read_table(data_dir, "recipe_jsonl")
    landing = tmp_path / "in"
    folder = tmp_path / "job"
    write_landing_files(
        landing, [line for line in lines if line["file_name"] in ("f4", "f5")]
    )
    start(stream_lines(spark, landing), str(folder)).awaitTermination()
    delete_commit(folder, 0)
    (
        folder
        / ("lines" if start is start_load else "malformed")
        / "batch=0"
        / "_SUCCESS"
    ).unlink()
    write_landing_files(landing, lines)
    start(
        stream_lines(spark, landing, files_per_batch=4), str(folder)
    ).awaitTermination()
    return folder


def stored_count(spark, path: Path) -> int:
    return spark.read.parquet(str(path)).count()


def test_incremental_load_takes_each_file_once(spark, awkward_dir, tmp_path):
    folder = run_in_two_parts(spark, start_load, awkward_dir, tmp_path)

    report = read_load_report(spark, str(folder))
    assert collect_rows(report) == expected(loads.incremental_load_job, awkward_dir)
    audit = run_sql(cross_check_sql(deliveries.file_audit), awkward_dir).to_pydict()
    kinds = spark.read.parquet(str(folder / "lines")).groupBy("kind").count()
    names = ("recipe", "malformed", "blank")
    assert_rows(kinds, *((kind, sum(audit[f"{kind}_count"])) for kind in names))
    loaded = read_loaded_files(spark, str(folder)).collect()
    assert {Path(row.file_name).name: row.recipe_count for row in loaded} == dict(
        zip(audit["file_name"], audit["recipe_count"])
    )

    def files() -> dict[Path, int]:
        return {
            path: path.stat().st_mtime_ns
            for path in folder.rglob("*")
            if path.is_file()
        }

    before = files()
    start_load(stream_lines(spark, tmp_path / "in"), str(folder)).awaitTermination()
    assert files() == before
