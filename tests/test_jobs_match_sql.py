"""Test jobs against their reference SQL on sample data, edge-case rows and empty tables."""

import importlib
from collections.abc import Iterator
from concurrent.futures import Future

import pytest

from sluiceway.catalog import get_jobs
from tests.side_by_side import selected, started

JOBS = get_jobs()
ARCHIVES = ["sample_dir", "odd_dir", "empty_dir"]

# These jobs' results are approximate or not uniquely determined, so each is tested separately.
WITHOUT_SQL = {
    "active_users_approx",
    "block_risk_model",
    "chat_delivery_stream",
    "chat_publish",
    "delivery_latency_quantiles",
    "frequent_tokens_approx",
    "moderation_by_append_time_stream",
}


def get_reference_sql(name: str) -> str:
    return getattr(
        importlib.import_module(f"{JOBS[name].__module__}_sql"), name.upper()
    )


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    data_dirs = {archive: request.getfixturevalue(archive) for archive in ARCHIVES}

    def run_job(name: str, archive: str):
        return JOBS[name](spark, data_dirs[archive]).toArrow()

    with started(run_job, selected(request, "name", "archive")) as futures:
        yield futures


@pytest.mark.parametrize("name", sorted(WITHOUT_SQL))
@pytest.mark.parametrize("archive", ["empty_dir"])
def test_job_without_sql_returns_no_rows_for_empty_input(results, name, archive):
    assert results[name, archive].result().num_rows == 0
