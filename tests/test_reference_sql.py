"""Every batch job with reference SQL agrees with it on real and odd data."""

import pytest

from cardwatch.plans import batch
from cardwatch.plans.reference_sql import reference_names, reference_sql
from tests.frames import compare


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    ok, message = compare(getattr(batch, name)(spark, root), reference_sql(name), root)
    assert ok, message
