"""Viewing model jobs against the reference SQL, on the small and the odd data sets."""

from __future__ import annotations

import pytest

from tessera import jobs
from tessera.plans import viewing_sql as vsql

from reference_sql import assert_same_rows

CASES = [
    ("stage_transactions", vsql.STAGE_TRANSACTIONS_SQL),
    ("staging_rejects", vsql.STAGING_REJECTS_SQL),
    ("map_user_country", vsql.MAP_USER_COUNTRY_SQL),
    ("map_asset_sport", vsql.MAP_ASSET_SPORT_SQL),
    ("asset_sport_conflicts", vsql.ASSET_SPORT_CONFLICTS_SQL),
    ("build_dim_sport", vsql.BUILD_DIM_SPORT_SQL),
    ("build_dim_country", vsql.BUILD_DIM_COUNTRY_SQL),
    ("active_users_by_country_year", vsql.ACTIVE_USERS_BY_COUNTRY_YEAR_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, name, sql, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same_rows(getattr(jobs, name)(spark, folder), sql, folder)
