"""Reference SQL (DuckDB dialect) stating what the viewing jobs return.

Each constant is a complete query over the source tables registered as views under
their own names.  The tests run these in DuckDB and compare with the Spark jobs.
The shared ``STAR_CTES`` state staging, the key maps and the dimensions.
"""

STAR_CTES = """
WITH legacy_rows AS (
    SELECT transaction_id, user_id, asset_id, CAST(streaming_date AS DATE) AS streaming_date,
           CAST(minutes_streamed AS INTEGER) AS minutes_streamed, device_type,
           'sqlite' AS source_system, row_id AS source_row, 0 AS priority
    FROM legacy_txns
),
csv_rows AS (
    SELECT NULLIF(NULLIF(transaction_id, 'NA'), '') AS transaction_id,
           NULLIF(NULLIF(user_id, 'NA'), '') AS user_id,
           NULLIF(NULLIF(asset_id, 'NA'), '') AS asset_id,
           CAST(TRY_STRPTIME(NULLIF(NULLIF(streaming_date, 'NA'), ''), '%Y-%m-%d') AS DATE) AS streaming_date,
           CAST(TRUNC(TRY_CAST(NULLIF(NULLIF(minutes_streamed, 'NA'), '') AS DECIMAL(38, 10))) AS INTEGER)
               AS minutes_streamed,
           NULLIF(NULLIF(device_type, 'NA'), '') AS device_type,
           'csv' AS source_system, line_no AS source_row, 1 AS priority
    FROM csv_txns
),
candidates AS (
    SELECT *,
           CASE WHEN source_system = 'sqlite' AND user_id IS NULL THEN 'null_user'
                WHEN transaction_id IS NULL OR asset_id IS NULL OR streaming_date IS NULL THEN 'null_key'
                WHEN minutes_streamed IS NULL THEN 'null_minutes' END AS reason
    FROM (SELECT * FROM legacy_rows UNION ALL SELECT * FROM csv_rows)
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id, asset_id, streaming_date
                                 ORDER BY priority, source_row) AS rn
    FROM candidates WHERE reason IS NULL
),
staged AS (
    SELECT transaction_id, user_id, asset_id, streaming_date, minutes_streamed, device_type, source_system
    FROM ranked WHERE rn = 1
),
user_country_map AS (
    SELECT s.user_id, MIN(c.country_id) AS country_id
    FROM subscribers s JOIN postal_codes p ON s.postal_code = p.postal_code
    JOIN cities c ON p.city_id = c.city_id
    GROUP BY s.user_id
),
asset_sport_map AS (
    SELECT asset_id, MIN(sport) AS sport_name FROM media_assets GROUP BY asset_id
),
dim_sport AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY sport_name COLLATE "C") AS INTEGER) AS sport_pk, sport_name
    FROM (SELECT DISTINCT sport AS sport_name FROM media_assets WHERE sport IS NOT NULL)
),
dim_country AS (
    SELECT country_id AS country_pk, country AS country_name FROM countries
),
dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_pk, CAST(d AS DATE) AS full_date,
           strftime(d, '%A') AS day_of_week, CAST(strftime(d, '%W') AS INTEGER) AS week_of_year,
           strftime(d, '%B') AS month_name, quarter(d) AS quarter, year(d) AS year
    FROM range(DATE '2019-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
)
"""

STAGE_TRANSACTIONS_SQL = STAR_CTES + "SELECT * FROM staged"

STAGING_REJECTS_SQL = STAR_CTES + """
SELECT source_system, source_row, reason FROM candidates WHERE reason IS NOT NULL
UNION ALL
SELECT source_system, source_row, 'duplicate' FROM ranked WHERE rn > 1
"""

MAP_USER_COUNTRY_SQL = STAR_CTES + "SELECT user_id, CAST(country_id AS INTEGER) AS country_id FROM user_country_map"

MAP_ASSET_SPORT_SQL = STAR_CTES + "SELECT * FROM asset_sport_map"

BUILD_DIM_SPORT_SQL = STAR_CTES + "SELECT * FROM dim_sport"

BUILD_DIM_COUNTRY_SQL = STAR_CTES + "SELECT * FROM dim_country"

ASSET_SPORT_CONFLICTS_SQL = """
SELECT asset_id, CAST(COUNT(DISTINCT sport) AS BIGINT) AS sport_count,
       list_sort(list(DISTINCT sport)) AS sports
FROM media_assets WHERE sport IS NOT NULL
GROUP BY asset_id HAVING COUNT(DISTINCT sport) >= 2
"""

ACTIVE_USERS_BY_COUNTRY_YEAR_SQL = STAR_CTES + """
SELECT dc.country_name, CAST(year(s.streaming_date) AS INTEGER) AS year,
       CAST(COUNT(DISTINCT s.user_id) AS BIGINT) AS active_users
FROM staged s JOIN user_country_map m ON m.user_id = s.user_id JOIN dim_country dc ON dc.country_pk = m.country_id
WHERE s.streaming_date BETWEEN DATE '2019-01-01' AND DATE '2025-12-31'
GROUP BY dc.country_pk, dc.country_name, 2
"""
