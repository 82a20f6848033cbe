from arenalytics.plans.catalog import jobs
from arenalytics.plans.sql import available


def test_every_job_is_documented():
    undocumented = [name for name, job in jobs().items() if not (job.__doc__ or "").strip()]
    assert undocumented == []


def test_every_statement_belongs_to_a_job():
    assert set(available()) <= set(jobs())
