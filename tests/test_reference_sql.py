"""Each job with reference SQL returns exactly the rows DuckDB computes from it."""

import pytest

from feedsmith.plans import batch
from feedsmith.streaming import jobs
from feedsmith.plans.reference_sql import BY_JOB
from helpers import duck, duck_rows, rows_of

TABLES = ["transactions_raw", "social_data_raw", "ad_campaign_raw", "logs_raw", "campaign_budgets"]


@pytest.mark.parametrize("job", sorted(BY_JOB))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, small_dir, odd_dir, job, which, tmp_dir):
    folder = small_dir if which == "small" else odd_dir
    writes = job.startswith(("curate_", "stream_"))
    kwargs = {"warehouse": tmp_dir} if writes else {}
    run = getattr(jobs, job) if job.startswith("stream_") else getattr(batch, job)
    got = rows_of(run(spark, folder, **kwargs))
    want = duck_rows(duck(folder, TABLES), BY_JOB[job])
    assert got == want
