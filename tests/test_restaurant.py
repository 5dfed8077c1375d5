"""Restaurant model jobs against the reference SQL, on the small and the odd data sets."""

from __future__ import annotations

import pytest

from tessera import jobs
from tessera.plans import restaurant_sql as rsql

from reference_sql import assert_same_rows

CASES = [
    ("clean_visit_extract", rsql.CLEAN_VISIT_EXTRACT_SQL),
    ("match_restaurant_names", rsql.MATCH_RESTAURANT_NAMES_SQL),
    ("build_restaurants", rsql.BUILD_RESTAURANTS_SQL),
    ("build_servers", rsql.BUILD_SERVERS_SQL),
    ("map_employees", rsql.MAP_EMPLOYEES_SQL),
    ("build_restaurant_servers", rsql.BUILD_RESTAURANT_SERVERS_SQL),
    ("build_customers", rsql.BUILD_CUSTOMERS_SQL),
    ("build_visits", rsql.BUILD_VISITS_SQL),
    ("build_orders", rsql.BUILD_ORDERS_SQL),
    ("build_payments", rsql.BUILD_PAYMENTS_SQL),
    ("load_restaurant_model", rsql.LOAD_RESTAURANT_MODEL_SQL),
    ("state_revenue_trend", rsql.STATE_REVENUE_TREND_SQL),
    ("state_revenue_by_year", rsql.STATE_REVENUE_BY_YEAR_SQL),
    ("check_restaurant_not_null", rsql.CHECK_RESTAURANT_NOT_NULL_SQL),
    ("check_restaurant_unique", rsql.CHECK_RESTAURANT_UNIQUE_SQL),
    ("check_restaurant_row_rules", rsql.CHECK_RESTAURANT_ROW_RULES_SQL),
    ("quarantine_invalid_visits", rsql.QUARANTINE_INVALID_VISITS_SQL),
    ("check_restaurant_foreign_keys", rsql.CHECK_RESTAURANT_FOREIGN_KEYS_SQL),
    ("check_functional_dependencies", rsql.CHECK_FUNCTIONAL_DEPENDENCIES_SQL),
    ("check_visit_cardinality", rsql.CHECK_VISIT_CARDINALITY_SQL),
    ("check_restaurant_business_rules", rsql.CHECK_RESTAURANT_BUSINESS_RULES_SQL),
    ("duplicate_customer_contacts", rsql.DUPLICATE_CUSTOMER_CONTACTS_SQL),
    ("reconcile_restaurant_load", rsql.RECONCILE_RESTAURANT_LOAD_SQL),
    ("revenue_by_meal_and_payment", rsql.REVENUE_BY_MEAL_AND_PAYMENT_SQL),
    ("server_workload", rsql.SERVER_WORKLOAD_SQL),
    ("loyalty_revenue_split", rsql.LOYALTY_REVENUE_SPLIT_SQL),
    ("wait_time_by_restaurant", rsql.WAIT_TIME_BY_RESTAURANT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, name, sql, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same_rows(getattr(jobs, name)(spark, folder), sql, folder)
