"""Every job with reference SQL returns exactly the SQL's rows in DuckDB."""

import pytest

from revledger import jobs
from revledger.plans import reference_sql, reference_sql_names

from helpers import assert_same_rows, duck


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, dataset):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    expected = duck(root).execute(reference_sql(name)).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, root).collect()]
    assert_same_rows(got, expected)
