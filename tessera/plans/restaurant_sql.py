"""Reference SQL (DuckDB dialect) stating what the restaurant-model jobs return.

Each constant is a complete query over the source tables registered as views under
their own names.  ``MODEL_CTES`` states the nine tables; the tests run these queries
in DuckDB and compare with the Spark jobs.  Cleaning rules that repeat per column are
written once as Python functions that produce the SQL expression.
"""

from __future__ import annotations


def _missing(c: str) -> str:
    return f"CASE WHEN {c} IN ('', 'N/A') THEN NULL ELSE {c} END"


def _date(c: str) -> str:
    slash = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})'"
    dash = "'^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})'"

    def ymd(y: str, m: str, d: str) -> str:
        return (f"CAST(TRY_STRPTIME({y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0'), '%Y-%m-%d') "
                f"AS DATE)")

    a, b, y = (f"regexp_extract({c}, {slash}, {i})" for i in (1, 2, 3))
    iy, im, idd = (f"regexp_extract({c}, {dash}, {i})" for i in (1, 2, 3))
    return (f"CASE WHEN regexp_matches({c}, {slash}) THEN COALESCE({ymd(y, a, b)}, {ymd(y, b, a)}) "
            f"WHEN regexp_matches({c}, {dash}) THEN {ymd(iy, im, idd)} END")


def _cents(c: str, precision: int = 10) -> str:
    return f"TRY_CAST(ROUND(TRY_CAST({c} AS DECIMAL(38, 18)), 2) AS DECIMAL({precision}, 2))"


def _int(c: str) -> str:
    return f"TRY_CAST(TRUNC(TRY_CAST({c} AS DECIMAL(38, 18))) AS INTEGER)"


def _flag(c: str) -> str:
    return f"COALESCE(lower(trim({c})) IN ('true', '1'), FALSE)"


def _blank(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')"


def _norm(c: str) -> str:
    return f"lower(regexp_replace({c}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'))"


LINES_CTE = f"""
lines AS (
    SELECT line_no, Restaurant AS rest_name, NULLIF(ServerEmpID, '') AS server_emp_id,
           {_missing('ServerName')} AS server_name, {_missing('CustomerName')} AS cust_name,
           {_missing('CustomerPhone')} AS cust_phone, {_missing('CustomerEmail')} AS cust_email,
           {_flag('LoyaltyMember')} AS loyalty_member, {_date('VisitDate')} AS visit_date,
           NULLIF(VisitTime, '') AS visit_time,
           CASE WHEN {_int('WaitTime')} IS NULL OR {_int('WaitTime')} < 0 THEN 0 ELSE {_int('WaitTime')} END
               AS wait_time,
           CASE WHEN {_int('PartySize')} IS NULL OR {_int('PartySize')} = 99 THEN 1 ELSE {_int('PartySize')} END
               AS party_size,
           CASE WHEN contains(Genders, 'm') AND contains(Genders, 'f') THEN 'mixed'
                WHEN contains(Genders, 'm') THEN 'all_male' WHEN contains(Genders, 'f') THEN 'all_female'
                ELSE 'unknown' END AS gender,
           CAST(CASE MealType WHEN 'Breakfast' THEN 1 WHEN 'Lunch' THEN 2 WHEN 'Dinner' THEN 3
                WHEN 'Take-Out' THEN 4 ELSE 4 END AS INTEGER) AS meal_type,
           COALESCE(lower(orderedAlcohol) = 'yes', FALSE) AS ordered_alcohol,
           {_cents('FoodBill')} AS food_bill, {_cents('AlcoholBill')} AS alcohol_bill,
           CAST(CASE PaymentMethod WHEN 'Mobile Payment' THEN 1 WHEN 'Cash' THEN 2 WHEN 'Credit Card' THEN 3
                ELSE 2 END AS INTEGER) AS method_id,
           {_cents('TipAmount')} AS tip, {_cents('DiscountApplied')} AS discount
    FROM visit_extract
)"""

MODEL_CTES = f"""
WITH {LINES_CTE.strip()},
names AS (
    SELECT Restaurant AS rest_name, COUNT(*) AS line_count, MIN(line_no) AS first_line
    FROM visit_extract GROUP BY Restaurant
),
matched AS (
    SELECT n.*,
           (SELECT MIN(entry_no) FROM restaurant_master m WHERE {_norm('m.rname')} = {_norm('n.rest_name')})
               AS exact_entry,
           (SELECT MIN(entry_no) FROM restaurant_master m WHERE contains(lower(m.rname), lower(n.rest_name)))
               AS sub_entry
    FROM names n
),
match_rows AS (
    SELECT mt.rest_name,
           CASE WHEN exact_entry IS NOT NULL THEN 'exact' WHEN sub_entry IS NOT NULL THEN 'substring'
                ELSE 'none' END AS match_kind,
           CAST(COALESCE(exact_entry, sub_entry) AS INTEGER) AS entry_no, m.rname AS master_name,
           CAST(mt.line_count AS BIGINT) AS line_count, mt.first_line, m.city, m.state, m.hasService
    FROM matched mt LEFT JOIN restaurant_master m ON m.entry_no = COALESCE(exact_entry, sub_entry)
),
restaurant AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY first_line) AS BIGINT) AS rest_id, rest_name,
           CASE WHEN entry_no IS NULL THEN 'Unknown' ELSE city END AS city,
           CASE WHEN entry_no IS NULL THEN 'XX' ELSE state END AS state,
           CASE WHEN entry_no IS NULL THEN TRUE ELSE COALESCE(lower(hasService) = 'yes', FALSE) END AS has_service
    FROM match_rows
),
server_tuples AS (
    SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY first_line) AS BIGINT) AS server_id
    FROM (SELECT ServerEmpID, ServerName, ServerBirthDate, StartDateHired, EndDateHired, HourlyRate, ServerTIN,
                 MIN(line_no) AS first_line
          FROM visit_extract WHERE NOT {_blank('ServerName')} AND ServerName <> 'N/A'
          GROUP BY ALL)
),
server AS (
    SELECT server_id, ServerName AS server_name, {_missing('ServerTIN')} AS tin,
           {_date('ServerBirthDate')} AS birth_date, {_date('StartDateHired')} AS work_start,
           {_date('EndDateHired')} AS work_end, {_cents('HourlyRate', 5)} AS hourly_rate
    FROM server_tuples
),
employees AS (
    SELECT e.emp_id, n.server_id
    FROM (SELECT ServerEmpID AS emp_id, arg_max(ServerName, server_id) AS name
          FROM server_tuples WHERE NOT {_blank('ServerEmpID')} GROUP BY ServerEmpID) e
    JOIN (SELECT ServerName AS name, MIN(server_id) AS server_id FROM server_tuples GROUP BY ServerName) n
      ON e.name = n.name
),
restaurant_server AS (
    SELECT DISTINCT r.rest_id, e.server_id
    FROM visit_extract v
    JOIN restaurant r ON r.rest_name IS NOT DISTINCT FROM v.Restaurant
    JOIN employees e ON e.emp_id = v.ServerEmpID
    WHERE NOT {_blank('v.ServerName')} AND v.ServerName <> 'N/A'
),
customer AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY first_line) AS BIGINT) AS cust_id,
           {_missing('CustomerName')} AS cust_name, {_missing('CustomerPhone')} AS cust_phone,
           {_missing('CustomerEmail')} AS cust_email, {_flag('LoyaltyMember')} AS loyalty_member
    FROM (SELECT CustomerName, CustomerPhone, CustomerEmail, LoyaltyMember, MIN(line_no) AS first_line
          FROM visit_extract
          WHERE NOT ({_blank('CustomerName')} AND {_blank('CustomerPhone')} AND {_blank('CustomerEmail')})
          GROUP BY ALL)
),
numbered AS (
    SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY line_no) AS BIGINT) AS visit_id FROM lines
),
visit AS (
    SELECT n.visit_id, r.rest_id, e.server_id,
           (SELECT MAX(c.cust_id) FROM customer c
             WHERE NOT (n.cust_name IS NULL AND n.cust_phone IS NULL AND n.cust_email IS NULL)
               AND c.cust_name IS NOT DISTINCT FROM n.cust_name AND c.cust_phone IS NOT DISTINCT FROM n.cust_phone
               AND c.cust_email IS NOT DISTINCT FROM n.cust_email) AS cust_id,
           n.visit_date, n.visit_time, n.wait_time, n.party_size, n.gender
    FROM numbered n
    LEFT JOIN restaurant r ON r.rest_name IS NOT DISTINCT FROM n.rest_name
    LEFT JOIN employees e ON e.emp_id = n.server_emp_id
),
"order" AS (
    SELECT visit_id AS order_id, visit_id, meal_type, ordered_alcohol, food_bill, alcohol_bill FROM numbered
),
payment AS (
    SELECT visit_id AS pay_id, visit_id AS order_id, method_id, tip, discount FROM numbered
),
meal AS (
    SELECT * FROM (VALUES (1, 'Breakfast'), (2, 'Lunch'), (3, 'Dinner'), (4, 'Take-Out')) t(meal_type, meal_name)
),
payment_type AS (
    SELECT * FROM (VALUES (1, 'Mobile Payment'), (2, 'Cash'), (3, 'Credit Card')) t(method_id, method_name)
),
net_rows AS (
    SELECT v.visit_id, v.rest_id, v.cust_id, v.visit_date, v.party_size,
           (o.food_bill + o.alcohol_bill) * (1 - p.discount) AS net
    FROM visit v JOIN "order" o ON o.visit_id = v.visit_id JOIN payment p ON p.order_id = o.order_id
)
"""

CLEAN_VISIT_EXTRACT_SQL = f"WITH {LINES_CTE.strip()} SELECT * FROM lines"

MATCH_RESTAURANT_NAMES_SQL = MODEL_CTES + (
    "SELECT rest_name, match_kind, entry_no, master_name, line_count FROM match_rows"
)
BUILD_RESTAURANTS_SQL = MODEL_CTES + "SELECT * FROM restaurant"
BUILD_SERVERS_SQL = MODEL_CTES + "SELECT * FROM server"
MAP_EMPLOYEES_SQL = MODEL_CTES + "SELECT * FROM employees"
BUILD_RESTAURANT_SERVERS_SQL = MODEL_CTES + "SELECT * FROM restaurant_server"
BUILD_CUSTOMERS_SQL = MODEL_CTES + "SELECT * FROM customer"
BUILD_VISITS_SQL = MODEL_CTES + "SELECT * FROM visit"
BUILD_ORDERS_SQL = MODEL_CTES + 'SELECT * FROM "order"'
BUILD_PAYMENTS_SQL = MODEL_CTES + "SELECT * FROM payment"

LOAD_RESTAURANT_MODEL_SQL = MODEL_CTES + """
SELECT 'restaurant' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM restaurant
UNION ALL SELECT 'server', COUNT(*) FROM server
UNION ALL SELECT 'restaurant_server', COUNT(*) FROM restaurant_server
UNION ALL SELECT 'customer', COUNT(*) FROM customer
UNION ALL SELECT 'visit', COUNT(*) FROM visit
UNION ALL SELECT 'order', COUNT(*) FROM "order"
UNION ALL SELECT 'payment', COUNT(*) FROM payment
UNION ALL SELECT 'meal', COUNT(*) FROM meal
UNION ALL SELECT 'payment_type', COUNT(*) FROM payment_type
"""

def _mean_cents(total: str, count: str, scale: int) -> str:
    """Half-up mean to 2 places of a decimal with ``scale`` places, by exact integer division."""
    num = f"CAST({total} * {10 ** scale} AS HUGEINT)"
    den = f"CAST({count} AS HUGEINT) * {10 ** scale}"
    q = f"((2 * abs({num}) * 100 + {den}) // (2 * {den}))"
    return f"CAST(sign({num}) * {q} / 100.0 AS DECIMAL(38, 2))"


STATE_REVENUE_TREND_SQL = MODEL_CTES + """
SELECT CAST(year(n.visit_date) AS INTEGER) AS year, CAST(SUM(n.net) AS DECIMAL(38, 4)) AS total_revenue
FROM net_rows n JOIN restaurant r ON r.rest_id = n.rest_id
WHERE r.state = 'FL' AND n.visit_date IS NOT NULL
GROUP BY 1
"""

STATE_REVENUE_BY_YEAR_SQL = MODEL_CTES + """
SELECT r.state, CAST(year(n.visit_date) AS INTEGER) AS year, CAST(SUM(n.net) AS DECIMAL(38, 4)) AS total_revenue,
       CAST(COUNT(DISTINCT n.visit_id) AS BIGINT) AS visits
FROM net_rows n JOIN restaurant r ON r.rest_id = n.rest_id
WHERE n.visit_date IS NOT NULL
GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# quality checks

_NOT_NULL = {
    "restaurant": ("rest_name", "city", "state", "has_service"),
    "server": ("server_name", "work_start", "hourly_rate"),
    "restaurant_server": ("rest_id", "server_id"),
    "customer": ("loyalty_member",),
    "visit": ("rest_id", "visit_date", "party_size"),
    "meal": ("meal_name",),
    "order": ("visit_id", "meal_type", "ordered_alcohol", "food_bill", "alcohol_bill"),
    "payment_type": ("method_name",),
    "payment": ("order_id", "method_id", "tip", "discount"),
}


def _q(table: str) -> str:
    return f'"{table}"'


CHECK_RESTAURANT_NOT_NULL_SQL = MODEL_CTES + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) "
    f"AS null_count, COUNT(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {_q(t)}"
    for t, cols in _NOT_NULL.items() for c in cols
)

_KEYS = (
    ("restaurant", ("rest_id",)), ("restaurant", ("rest_name",)), ("server", ("server_id",)),
    ("restaurant_server", ("rest_id", "server_id")), ("customer", ("cust_id",)),
    ("customer", ("cust_phone", "cust_email")), ("visit", ("visit_id",)), ("meal", ("meal_type",)),
    ("meal", ("meal_name",)), ("order", ("order_id",)), ("payment_type", ("method_id",)),
    ("payment_type", ("method_name",)), ("payment", ("pay_id",)),
)

CHECK_RESTAURANT_UNIQUE_SQL = MODEL_CTES + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{','.join(k)}' AS key_columns, CAST(COUNT(*) AS BIGINT) AS duplicate_keys, "
    f"COUNT(*) = 0 AS passed FROM (SELECT {', '.join(k)} FROM {_q(t)} "
    f"WHERE {' AND '.join(f'{c} IS NOT NULL' for c in k)} GROUP BY {', '.join(k)} HAVING COUNT(*) > 1)"
    for t, k in _KEYS
)

_ROW_RULES = (
    ("restaurant", "rest_name_length", "length(rest_name) <= 100"),
    ("restaurant", "city_length", "length(city) <= 50"),
    ("restaurant", "state_length", "length(state) <= 2"),
    ("server", "hourly_rate_nonnegative", "hourly_rate >= 0"),
    ("server", "work_end_after_start", "work_end IS NULL OR work_end >= work_start"),
    ("server", "server_name_length", "length(server_name) <= 100"),
    ("server", "tin_length", "length(tin) <= 11"),
    ("customer", "cust_name_length", "length(cust_name) <= 100"),
    ("customer", "cust_phone_length", "length(cust_phone) <= 20"),
    ("customer", "cust_email_length", "length(cust_email) <= 100"),
    ("visit", "gender_domain", "gender IN ('all_male', 'all_female', 'mixed', 'unknown')"),
    ("visit", "party_size_positive", "party_size > 0"),
    ("visit", "wait_time_nonnegative", "wait_time >= 0"),
    ("visit", "gender_length", "length(gender) <= 50"),
    ("order", "food_bill_nonnegative", "food_bill >= 0"),
    ("order", "alcohol_bill_nonnegative", "alcohol_bill >= 0"),
    ("payment", "tip_nonnegative", "tip >= 0"),
    ("payment", "discount_fraction", "discount BETWEEN 0 AND 1"),
)

CHECK_RESTAURANT_ROW_RULES_SQL = MODEL_CTES + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{r}' AS rule_name, CAST(COUNT(*) FILTER (WHERE NOT ({p})) AS BIGINT) "
    f"AS failed_rows, COUNT(*) FILTER (WHERE NOT ({p})) = 0 AS passed FROM {_q(t)}"
    for t, r, p in _ROW_RULES
)


def _failures(table: str, rows: str) -> str:
    """(visit_id, rule) for each rule broken by a row of ``rows`` (``table``'s rows with their visit id)."""
    checks = [(f"{c}_not_null", f"{c} IS NULL") for c in _NOT_NULL[table]]
    checks += [(r, f"NOT ({p})") for t, r, p in _ROW_RULES if t == table and not r.endswith("_length")]
    return "\nUNION ALL\n".join(
        f"SELECT _visit AS visit_id, '{name}' AS rule FROM ({rows}) x WHERE {cond}" for name, cond in checks
    )


QUARANTINE_INVALID_VISITS_SQL = MODEL_CTES + f""",
failures AS (
    {_failures("visit", "SELECT *, visit_id AS _visit FROM visit")}
    UNION ALL
    {_failures("order", 'SELECT *, visit_id AS _visit FROM "order"')}
    UNION ALL
    {_failures("payment", 'SELECT p.*, o.visit_id AS _visit FROM payment p JOIN "order" o ON o.order_id = p.order_id')}
)
SELECT visit_id, list_sort(list(DISTINCT rule)) AS failed_rules
FROM failures WHERE visit_id IS NOT NULL GROUP BY visit_id
"""

_REFS = (
    ("restaurant_server", "rest_id", "restaurant", "rest_id"),
    ("restaurant_server", "server_id", "server", "server_id"),
    ("visit", "rest_id", "restaurant", "rest_id"),
    ("visit", "server_id", "server", "server_id"),
    ("visit", "cust_id", "customer", "cust_id"),
    ("order", "visit_id", "visit", "visit_id"),
    ("order", "meal_type", "meal", "meal_type"),
    ("payment", "order_id", "order", "order_id"),
    ("payment", "method_id", "payment_type", "method_id"),
)

CHECK_RESTAURANT_FOREIGN_KEYS_SQL = MODEL_CTES + "\nUNION ALL\n".join(
    f"SELECT '{c}.{col}' AS child, '{p}' AS parent, CAST(COUNT(*) AS BIGINT) AS orphan_rows, COUNT(*) = 0 AS passed "
    f"FROM {_q(c)} ch WHERE ch.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {_q(p)} pa WHERE pa.{key} = ch.{col})"
    for c, col, p, key in _REFS
)

_EXPORT_FIELDS = (
    "Restaurant", "ServerEmpID", "ServerName", "ServerBirthDate", "StartDateHired", "EndDateHired", "HourlyRate",
    "ServerTIN", "CustomerName", "CustomerPhone", "CustomerEmail", "LoyaltyMember", "VisitDate", "VisitTime",
    "WaitTime", "PartySize", "Genders", "MealType", "orderedAlcohol", "FoodBill", "AlcoholBill", "PaymentMethod",
    "TipAmount", "DiscountApplied",
)


def _tuple_text(cols) -> str:
    """A text that is equal exactly when the tuples are equal, nulls included."""
    return " || chr(1) || ".join(f"COALESCE('v' || {c}, 'n')" for c in cols)


def _dependency(name: str, table: str, lhs, rhs) -> str:
    usable = " AND ".join(f"{c} IS NOT NULL AND {c} NOT IN ('', 'N/A')" for c in lhs)
    return (
        f"SELECT '{name}' AS dependency, CAST(COUNT(*) AS BIGINT) AS determinant_values, "
        f"CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS violations, COUNT(*) FILTER (WHERE n > 1) = 0 AS passed "
        f"FROM (SELECT {', '.join(lhs)}, COUNT(DISTINCT {_tuple_text(rhs)}) AS n FROM {table} "
        f"WHERE {usable} GROUP BY {', '.join(lhs)})"
    )


_VISIT_KEY = ("Restaurant", "VisitDate", "VisitTime", "ServerEmpID")

CHECK_FUNCTIONAL_DEPENDENCIES_SQL = "\nUNION ALL\n".join([
    _dependency("restaurant", "restaurant_master", ("rname",), ("city", "state", "hasService")),
    _dependency("employee", "visit_extract", ("ServerEmpID",),
                ("ServerName", "ServerBirthDate", "StartDateHired", "EndDateHired", "HourlyRate", "ServerTIN")),
    _dependency("phone_email", "visit_extract", ("CustomerPhone", "CustomerEmail"), ("CustomerName", "LoyaltyMember")),
    _dependency("email", "visit_extract", ("CustomerEmail",), ("CustomerName", "CustomerPhone", "LoyaltyMember")),
    _dependency("visit_key", "visit_extract", _VISIT_KEY, tuple(f for f in _EXPORT_FIELDS if f not in _VISIT_KEY)),
])

CHECK_VISIT_CARDINALITY_SQL = MODEL_CTES + """
SELECT 'visit_has_order' AS rule_name, CAST(COUNT(*) AS BIGINT) AS failing, COUNT(*) = 0 AS passed
FROM visit v WHERE NOT EXISTS (SELECT 1 FROM "order" o WHERE o.visit_id = v.visit_id)
UNION ALL
SELECT 'order_has_one_payment', CAST(COUNT(*) AS BIGINT), COUNT(*) = 0
FROM "order" o WHERE (SELECT COUNT(*) FROM payment p WHERE p.order_id = o.order_id) <> 1
"""

CHECK_RESTAURANT_BUSINESS_RULES_SQL = MODEL_CTES + """
SELECT 'no_alcohol_zero_bill' AS rule_name,
       CAST(COUNT(*) FILTER (WHERE NOT ordered_alcohol AND alcohol_bill IS NOT NULL AND alcohol_bill <> 0) AS BIGINT)
           AS failed_rows,
       COUNT(*) FILTER (WHERE NOT ordered_alcohol AND alcohol_bill IS NOT NULL AND alcohol_bill <> 0) = 0 AS passed
FROM "order"
UNION ALL
SELECT 'customer_identified',
       CAST(COUNT(*) FILTER (WHERE cust_name IS NULL AND cust_phone IS NULL AND cust_email IS NULL) AS BIGINT),
       COUNT(*) FILTER (WHERE cust_name IS NULL AND cust_phone IS NULL AND cust_email IS NULL) = 0
FROM customer
"""

DUPLICATE_CUSTOMER_CONTACTS_SQL = MODEL_CTES + """
SELECT cust_phone, cust_email, CAST(COUNT(*) AS BIGINT) AS customer_count, list_sort(list(cust_id)) AS cust_ids,
       CAST(COUNT(DISTINCT cust_name) AS BIGINT) AS names, MIN(loyalty_member) <> MAX(loyalty_member) AS loyalty_differs
FROM customer WHERE cust_phone IS NOT NULL AND cust_email IS NOT NULL
GROUP BY cust_phone, cust_email HAVING COUNT(*) > 1
"""


def _number_sum(c: str) -> str:
    return f"SUM(TRY_CAST({c} AS DECIMAL(38, 18)))"


RECONCILE_RESTAURANT_LOAD_SQL = MODEL_CTES + f""",
src AS (
    SELECT COUNT(DISTINCT Restaurant) + MAX(CASE WHEN Restaurant IS NULL THEN 1 ELSE 0 END) AS restaurants,
           COUNT(DISTINCT CASE WHEN NOT ({_blank('CustomerName')} AND {_blank('CustomerPhone')}
                                         AND {_blank('CustomerEmail')})
                               THEN {_tuple_text(('CustomerName', 'CustomerPhone', 'CustomerEmail'))} END) AS customers,
           COUNT(DISTINCT CASE WHEN NOT {_blank('ServerName')} AND ServerName <> 'N/A'
                                    AND NOT {_blank('ServerEmpID')} THEN ServerEmpID END) AS servers,
           COUNT(*) AS visits,
           {_number_sum('FoodBill')} AS food, {_number_sum('AlcoholBill')} AS alcohol, {_number_sum('TipAmount')} AS tips
    FROM visit_extract
),
tgt AS (
    SELECT (SELECT COUNT(*) FROM restaurant) AS restaurants, (SELECT COUNT(*) FROM customer) AS customers,
           (SELECT COUNT(*) FROM server) AS servers, (SELECT COUNT(*) FROM visit) AS visits,
           (SELECT SUM(food_bill) FROM "order") AS food, (SELECT SUM(alcohol_bill) FROM "order") AS alcohol,
           (SELECT SUM(tip) FROM payment) AS tips
),
pairs AS (
    SELECT 1 AS test_no, 'restaurants' AS check_name, CAST(s.restaurants AS DECIMAL(38, 4)) AS source_value,
           CAST(t.restaurants AS DECIMAL(38, 4)) AS target_value FROM src s, tgt t
    UNION ALL SELECT 2, 'customers', s.customers, t.customers FROM src s, tgt t
    UNION ALL SELECT 3, 'servers', s.servers, t.servers FROM src s, tgt t
    UNION ALL SELECT 4, 'visits', s.visits, t.visits FROM src s, tgt t
    UNION ALL SELECT 5, 'food', s.food, t.food FROM src s, tgt t
    UNION ALL SELECT 6, 'alcohol', s.alcohol, t.alcohol FROM src s, tgt t
    UNION ALL SELECT 7, 'tips', s.tips, t.tips FROM src s, tgt t
    UNION ALL SELECT 8, 'combined', COALESCE(s.food, 0) + COALESCE(s.alcohol, 0) + COALESCE(s.tips, 0),
                     COALESCE(t.food, 0) + COALESCE(t.alcohol, 0) + COALESCE(t.tips, 0) FROM src s, tgt t
)
SELECT CAST(test_no AS INTEGER) AS test_no, check_name, CAST(source_value AS DECIMAL(38, 4)) AS source_value,
       CAST(target_value AS DECIMAL(38, 4)) AS target_value,
       COALESCE(CASE WHEN test_no <= 4 THEN source_value = target_value
                     ELSE abs(source_value - target_value) < 0.01 END, FALSE) AS passed
FROM pairs
"""


REVENUE_BY_MEAL_AND_PAYMENT_SQL = MODEL_CTES + f"""
SELECT CAST(year(v.visit_date) AS INTEGER) AS year, m.meal_name, pt.method_name,
       CAST(COUNT(DISTINCT v.visit_id) AS BIGINT) AS visits,
       CAST(ROUND(SUM((o.food_bill + o.alcohol_bill) * (1 - p.discount)), 2) AS DECIMAL(38, 2)) AS total_revenue,
       {_mean_cents("SUM(p.tip)", "COUNT(p.tip)", 2)} AS avg_tip
FROM visit v JOIN "order" o ON o.visit_id = v.visit_id JOIN payment p ON p.order_id = o.order_id
LEFT JOIN meal m ON m.meal_type = o.meal_type LEFT JOIN payment_type pt ON pt.method_id = p.method_id
WHERE v.visit_date IS NOT NULL
GROUP BY 1, o.meal_type, p.method_id, m.meal_name, pt.method_name
"""

SERVER_WORKLOAD_SQL = MODEL_CTES + """,
served AS (
    SELECT v.server_id, COUNT(DISTINCT v.visit_id) AS visits, COUNT(DISTINCT v.rest_id) AS restaurants,
           COUNT(DISTINCT v.cust_id) AS customers,
           ROUND(SUM((o.food_bill + o.alcohol_bill) * (1 - p.discount)), 2) AS total_revenue
    FROM visit v LEFT JOIN "order" o ON o.visit_id = v.visit_id LEFT JOIN payment p ON p.order_id = o.order_id
    WHERE v.server_id IS NOT NULL
    GROUP BY v.server_id
)
SELECT s.server_id, s.server_name, CAST(COALESCE(x.visits, 0) AS BIGINT) AS visits,
       CAST(COALESCE(x.restaurants, 0) AS BIGINT) AS restaurants, CAST(COALESCE(x.customers, 0) AS BIGINT) AS customers,
       CAST(x.total_revenue AS DECIMAL(38, 2)) AS total_revenue
FROM server s LEFT JOIN served x ON x.server_id = s.server_id
"""

LOYALTY_REVENUE_SPLIT_SQL = MODEL_CTES + """
SELECT r.rest_name AS restaurant, CAST(year(v.visit_date) AS INTEGER) AS year,
       CASE WHEN v.cust_id IS NULL THEN 'anonymous' WHEN COALESCE(c.loyalty_member, false) THEN 'loyalty'
            ELSE 'other' END AS segment,
       CAST(COUNT(DISTINCT v.visit_id) AS BIGINT) AS visits,
       CAST(ROUND(SUM((o.food_bill + o.alcohol_bill) * (1 - p.discount)), 2) AS DECIMAL(38, 2)) AS total_revenue
FROM visit v JOIN restaurant r ON r.rest_id = v.rest_id
LEFT JOIN customer c ON c.cust_id = v.cust_id
LEFT JOIN "order" o ON o.visit_id = v.visit_id
LEFT JOIN payment p ON p.order_id = o.order_id
WHERE v.visit_date IS NOT NULL
GROUP BY r.rest_id, r.rest_name, 2, 3
"""

WAIT_TIME_BY_RESTAURANT_SQL = MODEL_CTES + f"""
SELECT r.rest_name AS restaurant, CAST(isodow(v.visit_date) AS INTEGER) AS weekday_no,
       dayname(v.visit_date) AS weekday, CAST(COUNT(*) AS BIGINT) AS visits,
       {_mean_cents("SUM(v.wait_time)", "COUNT(v.wait_time)", 0)} AS avg_wait_minutes,
       {_mean_cents("SUM(v.party_size)", "COUNT(v.party_size)", 0)} AS avg_party_size
FROM visit v JOIN restaurant r ON r.rest_id = v.rest_id
WHERE v.visit_date IS NOT NULL
GROUP BY r.rest_id, r.rest_name, 2, 3
"""
