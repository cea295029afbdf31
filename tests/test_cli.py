import pytest

from sluiceway import cli
from sluiceway.catalog import SERVICES, get_jobs
from sluiceway.payloads import ChatTopics
from sluiceway.sources.topics import FileTopics
from sluiceway.streaming.job import Locations, StreamingJob
from tests.rows import make_df, with_log_metadata, record, values


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition("(")[0] for line in lines[::2]] == list(get_jobs())
    assert all(line.endswith(".") for line in lines[1::2])


def test_parse_settings_converts_values_to_parameter_types():
    settings = ["output_dir=007", "partitions=5", 'topics={"messages":"chat"}']
    assert cli.parse_settings(get_jobs()["chat_publish"], settings) == {
        "output_dir": "007",
        "partitions": 5,
        "topics": ChatTopics(messages="chat"),
    }
    parsed = cli.parse_settings(
        SERVICES["redelivery-filter"].make, ["horizon_seconds=21600"]
    )
    assert parsed == {"horizon_seconds": 21_600}
    with pytest.raises(SystemExit, match="no parameter colour"):
        cli.parse_settings(get_jobs()["chat_publish"], ["colour=red"])


def test_run_saves_job_result(spark, sample_dir, tmp_path):
    cli.main(
        ["run", "topic_head", sample_dir, "count=2", "--save", str(tmp_path / "heads")]
    )
    saved_df = spark.read.parquet(str(tmp_path / "heads"))
    assert set(values(saved_df, "head_no")) == {(1,), (2,)}


def test_follow_resumes_from_checkpoint(spark, tmp_path):
    topics_dir = str(tmp_path / "topics")
    for row in with_log_metadata(
        [record("app-events", "k", {"id": event_id}) for event_id in (1, 2)]
    ):
        FileTopics(spark, topics_dir).append(make_df(spark, "topic_records", [row]))
        cli.main(
            [
                "follow",
                "event-reader",
                str(tmp_path / "job"),
                "--files",
                topics_dir,
                "--once",
            ]
        )
    events = spark.read.parquet(str(tmp_path / "job/output/events"))
    assert values(events, "batch_id", "id") == [(0, 1), (1, 2)]


@pytest.mark.parametrize("name", SERVICES)
def test_every_service_can_be_instantiated(spark, tmp_path, name):
    assert isinstance(
        SERVICES[name].make(spark, Locations.under(str(tmp_path))), StreamingJob
    )
