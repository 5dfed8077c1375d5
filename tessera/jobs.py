"""Jobs as functions of a session and a folder of source tables.

Each function reads the source tables it needs from ``tables_dir`` (one Parquet table
per name) and returns a DataFrame.  The two loads store their model once per
application below the shared folder named by ``spark.checkpoint.dir``; reports,
checks and maintenance jobs then read the stored tables, as a team loads the
warehouse once and runs its reports against it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from tessera import workspace
from tessera.plans import audience_reports as ar
from tessera.plans import catalog as ct
from tessera.plans import ingest as ig
from tessera.plans import maintenance as mt
from tessera.plans import name_checks as nc
from tessera.plans import restaurant as rm
from tessera.plans import restaurant_checks as rc
from tessera.plans import revenue_reports as rr
from tessera.plans import server_keys as sk
from tessera.plans import star_checks as sc
from tessera.plans import star_erasure as se
from tessera.plans import viewing_forecast as vf
from tessera.plans import viewing_reports as vr
from tessera.plans import viewing_summaries as vs
from tessera.plans import warehouse as wh
from tessera.plans.star_load import load_star_schema as _load_star
from tessera.plans.star_updates import add_export
from tessera.sources.sinks import read_table, refresh_table, stored_rows
from tessera.sources.tables import RESTAURANT_TABLES, VIEWING_TABLES, SourceTables
from tessera.streaming import staging as stream_staging
from tessera.streaming import visit_requests as stream_requests

# ---------------------------------------------------------------------------
# viewing model


def _viewing_sources(spark: SparkSession, tables_dir: str) -> SourceTables:
    return SourceTables(spark, tables_dir)


def _star_builder(spark: SparkSession, tables_dir: str, **held: bool):
    def build(folder: str) -> None:
        src = _viewing_sources(spark, tables_dir)
        _load_star(
            spark, src.legacy_txns, src.csv_txns, src.countries, src.media_assets,
            src.subscribers, src.postal_codes, src.cities, folder, **held,
        )

    return build


def _star_folder(spark: SparkSession, tables_dir: str, **held: bool) -> str:
    state = _source_state(spark, "star", tables_dir)
    return workspace.stored_once(spark, "star", state, _star_builder(spark, tables_dir, **held))


# Table handles of the stored models, per application and source folder.  A load
# that refreshes a model drops its handles, since their file listings are then stale.
_handles: dict[tuple[str, str, str], object] = {}


def _source_state(spark: SparkSession, kind: str, tables_dir: str) -> str:
    """What a stored model is built from: the folder and the state of its source files."""
    names = VIEWING_TABLES if kind == "star" else RESTAURANT_TABLES
    return f"{tables_dir}\n{SourceTables(spark, tables_dir).state(names)}"


def _handle_key(spark: SparkSession, kind: str, tables_dir: str) -> tuple[str, str, str]:
    return (spark.sparkContext.applicationId, kind, _source_state(spark, kind, tables_dir))


def stored_star(spark: SparkSession, tables_dir: str) -> wh.Star:
    """The star schema loaded from ``tables_dir``, stored once per application."""
    key = _handle_key(spark, "star", tables_dir)
    if key not in _handles:
        _handles[key] = wh.read_star(spark, _star_folder(spark, tables_dir))
    return _handles[key]


def load_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the stored star schema from both transaction sources and the lists; rows stored per stage."""
    _handles.pop(_handle_key(spark, "star", tables_dir), None)
    folder = workspace.refresh_stored(spark, "star", _source_state(spark, "star", tables_dir), _star_builder(spark, tables_dir))
    return read_table(spark, wh.star_paths(folder)["load_report"])


def add_export_to_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the star of the legacy viewings, then add the CSV export to it; what each year gained."""
    src = _viewing_sources(spark, tables_dir)
    folder = workspace.new_version_folder(spark, "growing-star")
    _load_star(
        spark, src.legacy_txns, src.csv_txns.where("false"), src.countries, src.media_assets,
        src.subscribers, src.postal_codes, src.cities, folder, hold_keys=True,
    )
    return add_export(spark, folder, src.csv_txns)


def erase_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the star, then erase all viewers that the subscriber list lacks; what each year lost."""
    src, folder = _viewing_sources(spark, tables_dir), workspace.new_version_folder(spark, "erased-star")
    _star_builder(spark, tables_dir)(folder)
    viewers = se.viewers_without_subscription(src.legacy_txns, src.csv_txns, src.subscribers)
    return se.erase_viewers(spark, folder, src.legacy_txns, src.csv_txns, viewers)


def stage_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy and CSV transactions merged and de-duplicated; the legacy row wins."""
    src = _viewing_sources(spark, tables_dir)
    return wh.stage_transactions(src.legacy_txns, src.csv_txns)


def staging_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source row staging leaves out, with its reason."""
    src = _viewing_sources(spark, tables_dir)
    return wh.staging_rejects(src.legacy_txns, src.csv_txns)


def build_dim_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country dimension keyed by the source's country id."""
    return wh.build_dim_country(_viewing_sources(spark, tables_dir).countries)


def build_dim_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sport dimension: distinct sports numbered in name order."""
    return wh.build_dim_sport(_viewing_sources(spark, tables_dir).media_assets)


def map_user_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subscriber's lowest country id through postal code and city."""
    src = _viewing_sources(spark, tables_dir)
    return wh.map_user_country(src.subscribers, src.postal_codes, src.cities)


def map_asset_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sport name per asset for the fact load."""
    return wh.map_asset_sport(_viewing_sources(spark, tables_dir).media_assets)


def asset_sport_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assets recorded with more than one sport."""
    return wh.asset_sport_conflicts(_viewing_sources(spark, tables_dir).media_assets)


def build_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily viewing fact."""
    return stored_star(spark, tables_dir).fact


def hours_by_sport_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewing hours and events per known sport and year."""
    return vr.hours_by_sport_year(stored_star(spark, tables_dir))


def events_by_sport_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewing events and hours per known sport and year, ranked by events."""
    return vr.events_by_sport_year(stored_star(spark, tables_dir))


def device_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per viewing year and device: events, hours and share of the year's events."""
    return vr.device_share_by_year(stored_star(spark, tables_dir))


def country_sport_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and hours per known country and known sport over the last three calendar years."""
    return vr.country_sport_matrix(stored_star(spark, tables_dir))


def active_users_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct subscribers with any staged viewing per known country and year."""
    # A star that is loaded for this report keeps its viewers' years, so the viewings are staged once.
    held = stored_rows(spark, wh.star_paths(_star_folder(spark, tables_dir, hold_viewers=True))["viewer_years"])
    years = wh.viewer_years(stage_transactions(spark, tables_dir)) if held is None else held
    return vr.active_users_by_country_year(years, stored_star(spark, tables_dir))


def viewer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many viewers of each starting month still watch in later months."""
    return ar.viewer_retention(stage_transactions(spark, tables_dir))


def sport_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sports share viewers."""
    return ar.sport_audience_overlap(stage_transactions(spark, tables_dir), map_asset_sport(spark, tables_dir))


def viewing_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's longest run of consecutive days with viewing."""
    return ar.viewing_streaks(stage_transactions(spark, tables_dir))


def viewing_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewing totals for every combination of year, sport, country and device."""
    return vr.viewing_totals(stored_star(spark, tables_dir))


def forecast_sport_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of each sport's weekly viewing hours for the calendar's last whole quarter, beside the actual ones."""
    return vf.forecast_sport_hours(stored_star(spark, tables_dir))


def _stored_summaries(spark: SparkSession, tables_dir: str, name: str, daily: DataFrame) -> DataFrame:
    """Store daily summaries, replacing those of an earlier run, and read them back."""
    folder = workspace.job_folder(spark, "viewing-summaries", workspace.fingerprint(tables_dir), name)
    refresh_table(daily, folder)
    return read_table(spark, folder)


def viewers_over_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct viewers of the day, week, four weeks and year up to every day, from stored daily summaries."""
    daily = vs.daily_viewers(stage_transactions(spark, tables_dir))
    return vs.viewers_over_periods(_stored_summaries(spark, tables_dir, "viewers", daily))


def viewing_time_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 95th percentile of viewing times per sport and year, from stored daily summaries."""
    daily = vs.daily_viewing_times(stage_transactions(spark, tables_dir), map_asset_sport(spark, tables_dir))
    return vs.viewing_time_spread(_stored_summaries(spark, tables_dir, "times", daily))


def weekly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, hours and active days per week of the calendar's last year."""
    return vr.weekly_activity(stored_star(spark, tables_dir))


def metrics_by_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known sport: streams, fact rows, hours and per-row means."""
    return vr.metrics_by_sport(stored_star(spark, tables_dir))


def metrics_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known country: streams, fact rows, hours and per-row means."""
    return vr.metrics_by_country(stored_star(spark, tables_dir))


def weekday_profile_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known sport and weekday over the last three calendar years."""
    return vr.weekday_profile_sport(stored_star(spark, tables_dir))


def weekday_profile_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known country and weekday over the last three calendar years."""
    return vr.weekday_profile_country(stored_star(spark, tables_dir))


def peak_weekday_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known sport's busiest weekday by hours, ranked."""
    return vr.peak_weekday(weekday_profile_sport(spark, tables_dir), "sport_name")


def peak_weekday_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known country's busiest weekday by hours, ranked."""
    return vr.peak_weekday(weekday_profile_country(spark, tables_dir), "country_name")


def hours_headline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the hours report."""
    return vr.hours_headline(hours_by_sport_year(spark, tables_dir))


def events_headline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the events report."""
    return vr.events_headline(events_by_sport_year(spark, tables_dir))


def weekly_headline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the weekly report."""
    return vr.weekly_headline(weekly_activity(spark, tables_dir))


def dimension_headline_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the per-sport metrics."""
    return vr.dimension_headline(metrics_by_sport(spark, tables_dir), "sport_name")


def dimension_headline_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the per-country metrics."""
    return vr.dimension_headline(metrics_by_country(spark, tables_dir), "country_name")


def peak_day_headline_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest single sport-weekday cell, the sport count and the year span."""
    star = stored_star(spark, tables_dir)
    return vr.peak_day_headline(vr.weekday_profile_sport(star), "sport_name", star.last_calendar_year())


def peak_day_headline_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest single country-weekday cell, the country count and the year span."""
    star = stored_star(spark, tables_dir)
    return vr.peak_day_headline(vr.weekday_profile_country(star), "country_name", star.last_calendar_year())


def format_headline_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display texts of the weekly headline figures."""
    return vr.format_headline_figures(weekly_headline(spark, tables_dir))


def check_fact_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact test 1: keys with no dimension row."""
    return sc.check_fact_orphans(stored_star(spark, tables_dir))


def check_fact_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact test 2: nulls in key and measure columns."""
    return sc.check_fact_not_null(stored_star(spark, tables_dir))


def check_fact_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact test 3: non-positive measures."""
    return sc.check_fact_positive(stored_star(spark, tables_dir))


def check_fact_seconds_per_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact test 4: seconds per event."""
    return sc.check_fact_seconds_per_event(stored_star(spark, tables_dir))


def check_country_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact test 5: busiest over quietest country."""
    return sc.check_country_balance(stored_star(spark, tables_dir))


def validate_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five fact tests, one verdict each."""
    return sc.validate_star(stored_star(spark, tables_dir))


def check_star_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicated keys in the star, its staging set and its key maps."""
    staged_check = read_table(spark, wh.star_paths(_star_folder(spark, tables_dir))["staged_check"])
    return sc.check_star_unique(stored_star(spark, tables_dir), staged_check)


# ---------------------------------------------------------------------------
# restaurant model


def _model_builder(spark: SparkSession, tables_dir: str):
    def build(folder: str) -> None:
        src = SourceTables(spark, tables_dir)
        rm.load_restaurant_model(spark, src.visit_extract, src.restaurant_master, folder)

    return build


def _model_folder(spark: SparkSession, tables_dir: str) -> str:
    source = _source_state(spark, "restaurant", tables_dir)
    return workspace.stored_once(spark, "restaurant", source, _model_builder(spark, tables_dir))


def stored_model(spark: SparkSession, tables_dir: str) -> rm.RestaurantModel:
    """The restaurant model loaded from ``tables_dir``, stored once per application."""
    key = _handle_key(spark, "restaurant", tables_dir)
    if key not in _handles:
        _handles[key] = rm.read_model(spark, _model_folder(spark, tables_dir))
    return _handles[key]


def load_restaurant_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalise the visit export and the restaurant list into the stored nine tables; rows per table."""
    _handles.pop(_handle_key(spark, "restaurant", tables_dir), None)
    source = _source_state(spark, "restaurant", tables_dir)
    folder = workspace.refresh_stored(spark, "restaurant", source, _model_builder(spark, tables_dir))
    return read_table(spark, rm.model_paths(folder)["load_report"])


def clean_visit_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line cleaned into typed visit, order and payment values."""
    return rm.clean_visit_extract(SourceTables(spark, tables_dir).visit_extract)


def match_restaurant_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each export restaurant name matches the restaurant list."""
    src = SourceTables(spark, tables_dir)
    return rm.match_restaurant_names(src.visit_extract, src.restaurant_master).select(*rm.MATCH_COLUMNS)


def audit_name_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List entries that hold each export name as plain text and as a regular expression."""
    src = SourceTables(spark, tables_dir)
    return nc.audit_name_patterns(src.visit_extract, src.restaurant_master)


def suggest_known_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known names that misspelt restaurant and server names may stand for."""
    src = SourceTables(spark, tables_dir)
    return nc.suggest_known_names(src.visit_extract, src.restaurant_master, src.visit_requests, stored_model(spark, tables_dir))


def build_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored restaurant table."""
    return stored_model(spark, tables_dir).restaurant


def build_servers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored server table."""
    return stored_model(spark, tables_dir).server


def map_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export employee id mapped to one server key, namesakes merged."""
    return rm.map_employees(rm.server_tuples(SourceTables(spark, tables_dir).visit_extract))


def build_restaurant_servers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored restaurant-to-server bridge."""
    return stored_model(spark, tables_dir).restaurant_server


def build_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored customer table."""
    return stored_model(spark, tables_dir).customer


def build_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored visit table."""
    return stored_model(spark, tables_dir).visit


def build_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored order table."""
    return stored_model(spark, tables_dir).order


def build_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored payment table."""
    return stored_model(spark, tables_dir).payment


def restaurant_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant: visits, customers, loyalty customers and net spent."""
    return rr.restaurant_summary(stored_model(spark, tables_dir))


def recent_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant revenue, mean net and mean party size over the two latest years."""
    return rr.recent_sales(stored_model(spark, tables_dir))


def state_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue per year for Florida restaurants."""
    return rr.state_revenue_trend(stored_model(spark, tables_dir))


def state_revenue_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue per state and year."""
    return rr.state_revenue_by_year(stored_model(spark, tables_dir))


def revenue_by_meal_and_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, net revenue and mean tip per visit year, meal and payment method."""
    return rr.revenue_by_meal_and_payment(stored_model(spark, tables_dir))


def server_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server: visits, restaurants, customers and net revenue."""
    return rr.server_workload(stored_model(spark, tables_dir))


def server_tenure_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server: years of service, visits per active month and net revenue per visit."""
    return rr.server_tenure_revenue(stored_model(spark, tables_dir))


def wait_time_by_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant and weekday: visits, mean wait minutes and mean party size."""
    return rr.wait_time_by_weekday(stored_model(spark, tables_dir))


def loyalty_revenue_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant and visit year: visits and net revenue of loyalty, other and anonymous visits."""
    return rr.loyalty_revenue_split(stored_model(spark, tables_dir))


def reconcile_restaurant_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four count and four amount tests of the stored model against the export."""
    return rc.reconcile_load(SourceTables(spark, tables_dir).visit_extract, stored_model(spark, tables_dir))


def check_restaurant_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls in every declared not-null column of the model."""
    return rc.check_not_null(stored_model(spark, tables_dir))


def check_restaurant_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicated primary and unique keys of the model."""
    return rc.check_unique(stored_model(spark, tables_dir))


def check_restaurant_row_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each declared row rule or length limit."""
    return rc.check_row_rules(stored_model(spark, tables_dir))


def quarantine_invalid_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits breaking a rule, with the rules broken; valid and rejected rows are stored apart."""
    model = stored_model(spark, tables_dir)
    folder = workspace.new_version_folder(spark, "quarantine")
    # The rejected visits are stored first and read back, so the three valid tables
    # reuse them instead of each recomputing every rule.
    rc.quarantine_invalid_visits(model).write.mode("overwrite").parquet(f"{folder}/failed_rules")
    rejected = read_table(spark, f"{folder}/failed_rules")
    rejected.join(model.visit, "visit_id", "left").write.mode("overwrite").parquet(f"{folder}/rejected_visit")
    parts = rc.split_valid_visits(model, rejected)
    for name in ("visit", "order", "payment"):
        parts[name].write.mode("overwrite").parquet(f"{folder}/{name}")
    return rejected


def check_restaurant_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows whose key names no parent row."""
    return rc.check_foreign_keys(stored_model(spark, tables_dir))


def check_functional_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The design's functional dependencies on the raw export and the list."""
    src = SourceTables(spark, tables_dir)
    return rc.check_functional_dependencies(src.visit_extract, src.restaurant_master)


def check_visit_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit has an order and every order exactly one payment."""
    return rc.check_visit_cardinality(stored_model(spark, tables_dir))


def check_restaurant_business_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No alcohol ordered means no alcohol bill; every customer has an identifier."""
    return rc.check_business_rules(stored_model(spark, tables_dir))


def duplicate_customer_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone and email pairs held by more than one customer row."""
    return rc.duplicate_customer_contacts(stored_model(spark, tables_dir))


# ---------------------------------------------------------------------------
# write path and maintenance: each run writes a new version of the affected tables


def _write_version(spark: SparkSession, kind: str, tables: dict[str, DataFrame], report: DataFrame) -> DataFrame:
    """Write every table of a new version, then its report last; return the stored report."""
    folder = workspace.new_version_folder(spark, kind)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
    report.write.mode("overwrite").parquet(f"{folder}/_report")
    return spark.read.parquet(f"{folder}/_report")


def store_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the keyed visit requests to the model: one row per request with its new visit id."""
    out = ig.store_visits(stored_model(spark, tables_dir), SourceTables(spark, tables_dir).keyed_requests)
    return _write_version(spark, "store-visits", out.rows, out.results)


def store_brief_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add visits recorded with few fields; the others get their declared defaults."""
    brief = SourceTables(spark, tables_dir).keyed_requests.select(
        "src_ord", "rest_id", "server_id", "cust_id", "visit_date", "wait_time", "meal_type", "food_bill", "method_id")
    out = ig.store_visits(stored_model(spark, tables_dir), ig.with_declared_defaults(brief))
    return _write_version(spark, "store-brief-visits", out.rows, ig.stored_values(out))


def store_new_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the named visit requests, creating missing entities: one row per request with its keys."""
    out = ig.store_new_visits(stored_model(spark, tables_dir), SourceTables(spark, tables_dir).visit_requests)
    return _write_version(spark, "store-new-visits", out.rows, out.results)


def _with_pending_requests(spark: SparkSession, tables_dir: str) -> rm.RestaurantModel:
    """Store a new version of the model that also holds all pending requests."""
    src, model = SourceTables(spark, tables_dir), stored_model(spark, tables_dir)
    folder = workspace.new_version_folder(spark, "applied-requests")
    for step, (store, requests) in {"keyed": (ig.store_visits, src.keyed_requests),
                                    "named": (ig.store_new_visits, src.visit_requests)}.items():
        added = store(model, requests).rows
        for name, rows in added.items():
            rows.write.parquet(f"{folder}/{step}/{name}")
        model = model.with_rows({name: spark.read.parquet(f"{folder}/{step}/{name}") for name in added})
    return rm.store_version(spark, model, f"{folder}/model")


def apply_visit_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add all pending requests as a new version of the model and report every restaurant from it."""
    return rr.growth_by_restaurant(stored_model(spark, tables_dir), _with_pending_requests(spark, tables_dir))


def reconcile_visits_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the export line by line with the model's version that holds all pending requests."""
    return rc.reconcile_visits(SourceTables(spark, tables_dir).visit_extract, _with_pending_requests(spark, tables_dir))


def label_state_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency labels of one state's revenue per year."""
    return rr.label_state_revenue(stored_model(spark, tables_dir))


def delete_restaurants_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove the restaurants matched to no list entry, with everything that depends on them."""
    out = mt.delete_restaurants_cascade(spark, stored_model(spark, tables_dir))
    return _write_version(spark, "delete-restaurants", out.tables, out.report)


def delete_customers_set_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove customers without any identifier; their visits keep a null customer key."""
    out = mt.delete_customers_set_null(spark, stored_model(spark, tables_dir))
    return _write_version(spark, "delete-customers", out.tables, out.report)


def merge_duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge customers who share phone and email, and move their visits to the one that stays."""
    out = mt.merge_duplicate_customers(stored_model(spark, tables_dir))
    return _write_version(spark, "merge-customers", out.tables, out.report)


def delete_lookup_restrict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Try to remove every meal and payment code; codes in use are kept."""
    out = mt.delete_lookup_restrict(spark, stored_model(spark, tables_dir))
    return _write_version(spark, "delete-lookups", out.tables, out.report)


def update_keys_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift every restaurant key by 1000 and carry the new keys into the child tables."""
    out = mt.update_keys_cascade(spark, stored_model(spark, tables_dir))
    return _write_version(spark, "update-keys", out.tables, out.report)


def repair_server_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every employee one server row of their own and move the visits there."""
    model, paths = stored_model(spark, tables_dir), rm.model_paths(_model_folder(spark, tables_dir))
    return sk.repair_server_keys(
        spark, model, SourceTables(spark, tables_dir).visit_extract, read_table(spark, paths["numbered_lines"]),
        read_table(spark, paths["employee_map"]), workspace.new_version_folder(spark, "server-keys"))


# ---------------------------------------------------------------------------
# published reports

PRINTED_PEAKS = 10
REPORT_TOTALS = ("total_spent", "total_revenue", "total_streaming_hours")


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ten printed reports, replacing earlier ones; rows and total of each."""
    model, star = _stored_models(spark, tables_dir)
    reports = {
        "restaurant_summary": rr.restaurant_summary(model),
        "recent_sales": rr.recent_sales(model),
        "state_revenue_trend": rr.state_revenue_trend(model),
        "hours_by_sport_year": vr.hours_by_sport_year(star),
        "events_by_sport_year": vr.events_by_sport_year(star),
        "weekly_activity": vr.weekly_activity(star),
        "metrics_by_sport": vr.metrics_by_sport(star),
        "metrics_by_country": vr.metrics_by_country(star),
        "peak_weekday_sport": vr.top_peaks(vr.peak_weekday(vr.weekday_profile_sport(star), "sport_name"), PRINTED_PEAKS),
        "peak_weekday_country": vr.top_peaks(
            vr.peak_weekday(vr.weekday_profile_country(star), "country_name"), PRINTED_PEAKS),
    }
    folder = workspace.job_folder(spark, "reports", workspace.fingerprint(tables_dir))
    published = None
    for name, report in reports.items():
        refresh_table(report, f"{folder}/{name}")
        figure = next(column for column in REPORT_TOTALS if column in report.columns)
        # Each figure counts as it is shown, not as its nearest binary fraction.
        line = read_table(spark, f"{folder}/{name}").agg(
            F.lit(name).alias("report_name"), F.count(F.lit(1)).alias("row_count"),
            F.sum(F.col(figure).cast("decimal(28,4)")).cast("decimal(38,4)").alias("total"))
        published = line if published is None else published.unionByName(line)
    return published


# ---------------------------------------------------------------------------
# streams


def stream_stage_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the legacy rows, then the CSV export read as a stream; the staged table at the end."""
    folder = workspace.new_version_folder(spark, "stream-staging")
    src = _viewing_sources(spark, tables_dir)
    query = stream_staging.start_staging_stream(
        spark, src.legacy_txns, stream_staging.read_csv_stream(spark, src.path("csv_txns")),
        f"{folder}/staged", f"{folder}/_checkpoint",
    )
    query.awaitTermination()
    return stream_staging.read_staged(spark, f"{folder}/staged")


def stream_store_new_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the named visit requests read as a stream; one result row per request at the end."""
    folder = workspace.new_version_folder(spark, "stream-visits")
    query = stream_requests.start_request_stream(
        spark, stored_model(spark, tables_dir),
        stream_requests.read_request_stream(spark, SourceTables(spark, tables_dir).path("visit_requests")),
        folder, f"{folder}/_checkpoint",
    )
    query.awaitTermination()
    return stream_requests.read_results(spark, folder)


# ---------------------------------------------------------------------------
# catalog tables


def _stored_models(spark: SparkSession, tables_dir: str) -> tuple[rm.RestaurantModel, wh.Star]:
    """Both models; their loads share no table, so each uses the cores that the other leaves idle."""
    with ThreadPoolExecutor(2) as pool:
        model, star = (pool.submit(inheritable_thread_target(spark)(stored), spark, tables_dir)
                       for stored in (stored_model, stored_star))
        return model.result(), star.result()


def _loaded_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    model, star = _stored_models(spark, tables_dir)
    tables = {name: df for name, df in model.tables().items() if name not in ("meal", "payment_type")}
    tables.update({
        "dim_country": star.dim_country, "dim_sport": star.dim_sport, "dim_date": star.dim_date,
        "fact": star.fact, "user_country_map": star.user_country_map, "asset_sport_map": star.asset_sport_map,
    })
    return tables


def _run_database(spark: SparkSession) -> tuple[str, str]:
    folder = workspace.new_version_folder(spark, "catalog")
    return "tessera_" + folder.rsplit("/", 1)[-1], folder


def create_model_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create both models' typed tables and check that the loaded models conform to them."""
    database, folder = _run_database(spark)
    created = ct.create_model_tables(spark, database, folder)
    conforms = ct.schema_conformance(spark, database, _loaded_tables(spark, tables_dir))
    return created.join(conforms, "table_name", "left")


def drop_model_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create both models' tables over the loaded models' files, then drop them children first.

    The files are neither copied nor removed.
    """
    database, folder = _run_database(spark)
    ct.create_model_tables(spark, database, folder)
    ct.register_tables(spark, database, folder, _loaded_tables(spark, tables_dir))
    return ct.drop_model_tables(spark, database)
