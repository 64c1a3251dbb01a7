"""Each job over the sf0.01 tables equals its reference SQL run in DuckDB."""

import pytest

from rivulet.plans import names, users
from tests.oracle import assert_same

CASES = [
    (names.names_top_ten, names.NAMES_TOP_TEN_SQL),
    (names.names_quality_report, names.NAMES_QUALITY_REPORT_SQL),
    (names.names_prepared_checked, names.NAMES_PREPARED_SQL),
    (names.names_yearly_totals, names.NAMES_YEARLY_TOTALS_SQL),
    (users.users_scd1, users.USERS_SCD1_SQL),
    (users.users_scd2_history, users.USERS_SCD2_HISTORY_SQL),
    (users.users_scd2_city_tracked, users.USERS_SCD2_CITY_TRACKED_SQL),
    (users.users_cdc_batch_metrics, users.USERS_CDC_BATCH_METRICS_SQL),
    (users.users_as_of, users.USERS_AS_OF_SQL),
    (users.users_current_by_city, users.USERS_CURRENT_BY_CITY_SQL),
    (users.users_scd2_insert_version, users.USERS_SCD2_INSERT_VERSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)
