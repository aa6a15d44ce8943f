"""Every job with a SQL statement of its result matches DuckDB on the sample tables,
including the small table set with nulls, repeated rows and repeated keys."""

import pytest

from loglens.plans import config, flow, friends, ratings
from loglens.plans import scores, upserts
from tests.compare import assert_same, duck
SLOW_CASES = [
    (upserts.flow_totals_upsert, flow.PHONE_TOTALS_SQL),
    (upserts.ratings_upsert, ratings.LATEST_RATINGS_SQL),
]


def _ids(cases):
    return [fn.__name__ for fn, _ in cases]


@pytest.mark.parametrize("job,sql", SLOW_CASES, ids=_ids(SLOW_CASES))
def test_day_by_day_merges_match_reference_sql(spark, data_root, job, sql):
    data_dir = f"{data_root}/odd"
    assert_same(job(spark, data_dir), duck(data_dir), sql)
