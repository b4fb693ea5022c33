"""Runnable jobs: each takes a Spark session and the folder of raw tables.

Every job reads the raw tables it needs from ``tables_dir`` (one Parquet table per
source, see ``hiremap.sources.tables``), builds its plan from the library's
operators and returns a DataFrame. Jobs that publish or load tables write them
under the session's shared work folder (``hiremap.sinks.work_root``) and return
what they read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremap.functions import company_name_key
from hiremap.operators import fuzzy, lifecycle
from hiremap.plans import (
    checks,
    costs,
    coverage,
    dashboard,
    enrich,
    history,
    landing,
    market,
    nearby,
    offer_terms,
    register_history,
    reposts,
    salary_texts,
    sensitive,
    staging,
)
from hiremap.plans.current_offers import upsert_offers as upsert_offer_rows
from hiremap.plans.figures import DashboardFigures
from hiremap.session import tune
from hiremap.sinks import Warehouse, load_stock_snapshot, work_root, write_clustered, write_run_partition
from hiremap.sources import partition_range, read_raw
from hiremap.sources.changed_files import read_changed_files
from hiremap.sources.fields import land_all_fields, page_fields
from hiremap.sources.files import NAF_LABEL_SCHEMA
from hiremap.sources.pages import read_offer_pages, split_landed
from hiremap.sources.schemas import OFFER_RAW_SCHEMA
from hiremap.sources.tables import latest_snapshot, stream_path, table_path
from hiremap.sinks.storage import path_exists
from hiremap.streaming import offers as offer_streams

# Default parameters of the dashboard and cost jobs.
DEFAULT_PERIOD = ("2024-03-01", "2024-03-31")
DEFAULT_SLICE = {"lo": "2024-04-01", "hi": "2024-06-30", "contracts": ("CDI", "CDD")}
DEFAULT_COST_DAY = "2024-06-15"
DEFAULT_RETENTION_AS_OF = "2025-01-01T00:00:00+00:00"
DEFAULT_HISTOGRAM_WIDTH = 5000

# Raw tables that are searched for sensitive columns.
LAKE_TABLES = (
    "offres", "offre_pages", "extract_pages", "offres_partenaires", "etablissements", "unites_legales",
    "geo_communes", "geo_communes_api", "geo_departements", "geo_regions", "naf_labels",
    "billing", "budgets", "file_inventory", "landed_files", "file_manifest",
)


class RawTables:
    """Lazy access to the raw tables of one landing folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._read:
            self._read[name] = read_raw(self.spark, self.dir, name)
        return self._read[name]


def _raw(spark: SparkSession, tables_dir: str) -> RawTables:
    tune(spark)
    return RawTables(spark, tables_dir)


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, f"{work_root(spark)}/warehouse")


# ---------------------------------------------------------------- staged inputs


def _offers_full(r: RawTables) -> DataFrame:
    return staging.stage_offers_full(r.offres)


def _sites_full(r: RawTables) -> DataFrame:
    return staging.stage_establishments_full(r.etablissements)


def _units(r: RawTables) -> DataFrame:
    return staging.stage_legal_units(r.unites_legales)


def _communes_full(r: RawTables) -> DataFrame:
    return staging.stage_communes_full(r.geo_communes_api)


def _detail(r: RawTables) -> DataFrame:
    return _detail_of(r, _offers_full(r))


def _detail_of(r: RawTables, offers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return enrich.offer_detail(
        offers,
        _sites_full(r),
        _units(r),
        _communes_full(r),
        staging.stage_departments(r.geo_departements),
        staging.stage_regions(r.geo_regions),
        r.naf_labels,
        keep,
    )


def _as_coded(r: RawTables) -> DataFrame:
    return enrich.enrich_offers_as_coded(
        staging.stage_offers(r.offres),
        staging.stage_establishments(r.etablissements),
        staging.stage_communes(r.geo_communes),
    )


# ---------------------------------------------------------------- as-coded transform


def stage_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every raw offer row with a usable id (repeats kept)."""
    return staging.stage_offers(_raw(spark, tables_dir).offres)


def stage_establishments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every register row with a usable SIRET (all snapshots, repeats kept)."""
    return staging.stage_establishments(_raw(spark, tables_dir).etablissements)


def stage_communes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every flat commune row with a postal code."""
    return staging.stage_communes(_raw(spark, tables_dir).geo_communes)


def enriched_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged offers joined to sites by SIRET and to communes by postal code."""
    return _as_coded(_raw(spark, tables_dir))


def job_market_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole as-coded transform and publish its layers.

    The three staging results become session views, the intermediate table and the
    mart are rebuilt in their layers (overwrite, never append), and the mart is
    returned as read back from the catalog.
    """
    r = _raw(spark, tables_dir)
    wh = _warehouse(spark)
    offers = wh.publish_view(staging.stage_offers(r.offres), "stg_offers")
    sites = wh.publish_view(staging.stage_establishments(r.etablissements), "stg_establishments")
    communes = wh.publish_view(staging.stage_communes(r.geo_communes), "stg_communes")
    enriched = wh.write_table(
        enrich.enrich_offers_as_coded(offers, sites, communes), "intermediate", "int_enriched_offers"
    )
    return wh.write_table(enrich.job_market_mart(enriched), "marts", "mart_job_market")


def offers_by_region_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct offers per region and contract type in the as-coded mart."""
    mart = enrich.job_market_mart(_as_coded(_raw(spark, tables_dir)))
    return mart.groupBy("region", "type_contrat").agg(F.count_distinct("offre_id").alias("n_offres"))


# Descriptions stored with the published mart.
MART_DESCRIPTION = "Job offers linked to their employer site and workplace, one row per match."
MART_COLUMN_DESCRIPTIONS = {
    "offre_id": "Offer identifier as published by the job board, white space removed.",
    "intitule_poste": "Job title, cleaned and upper-cased, accents kept.",
    "type_contrat": "Contract type code (CDI, CDD, ...), cleaned and upper-cased.",
    "date_publication": "UTC calendar date on which the offer was created.",
    "siret": "Employer site identifier given by the offer (14 digits).",
    "siren": "Employer company identifier (9 digits) from the register.",
    "code_naf": "Industry code of the employer site from the register.",
    "commune": "Employer site commune, else the commune of the workplace postal code.",
    "region": "Region of the workplace postal code.",
}
MART_TAGS = {"owner": "data-engineering", "sensitivity": "internal"}


def documented_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the job-market mart with its descriptions and tags in the catalog."""
    r = _raw(spark, tables_dir)
    mart = enrich.job_market_mart(_as_coded(r))
    return _warehouse(spark).write_documented_table(
        mart, "marts", "mart_job_market_documented", MART_DESCRIPTION, MART_COLUMN_DESCRIPTIONS, MART_TAGS
    )


# ---------------------------------------------------------------- landing and loads


def land_offer_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten landed API pages into raw offer rows stored by run date.

    Rows land under ``run_date`` partitions. A rerun replaces all of its own dates, also those that
    now have no offers, and no others. Pages that do not parse keep a row that quarantines them
    (``sources.pages.split_landed``). Returns the offers of this input's run dates.
    """
    pages = _raw(spark, tables_dir).offre_pages
    rows = read_offer_pages(pages)
    path = f"{work_root(spark)}/landing/offre_pages"
    write_run_partition(rows, path)
    landed = spark.read.schema(rows.schema).parquet(path)
    dates = pages.select("run_date").distinct()
    return split_landed(landed.join(dates, "run_date", "left_semi"))[0]


def load_register_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite the raw site table with the register stock and report the load."""
    r = _raw(spark, tables_dir)
    path = f"{work_root(spark)}/warehouse/raw/sirene_etablissements"
    rows = load_stock_snapshot(r.etablissements, path)
    snapshots = spark.read.parquet(path).select("run_date").distinct().count()
    return spark.createDataFrame([(rows, snapshots)], "rows_loaded bigint, snapshots bigint")


def naf_label_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the industry label lookup into the raw layer with a fixed schema."""
    r = _raw(spark, tables_dir)
    labels = r.naf_labels.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in NAF_LABEL_SCHEMA.fields]
    )
    return _warehouse(spark).write_table(labels, "raw", "naf_labels")


def upsert_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all offer runs into a fresh current-offer table, one row per offer id."""
    r = _raw(spark, tables_dir)
    return upsert_offer_rows(_warehouse(spark), f"current_offers_{uuid.uuid4().hex}", r.offres)


def _stream_paths(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    """Data and progress of a stream: the same places whenever it reads the same source."""
    base = f"{work_root(spark)}/streams/{name}_{hashlib.sha256(source.encode()).hexdigest()[:16]}"
    return f"{base}/data", f"{base}/checkpoint"


def ingest_new_offer_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the offer files of the landing folder as a file stream (runs resume)."""
    tune(spark)
    source = stream_path(tables_dir, "offres")
    return offer_streams.ingest_new_files(spark, source, *_stream_paths(spark, "staged_offers", source))


def maintain_current_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the current offers up to date from the offer file stream."""
    tune(spark)
    source = stream_path(tables_dir, "offres")
    return offer_streams.maintain_current_offers(spark, source, _stream_paths(spark, "current_offers", source)[1])


def daily_offer_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the API pages that arrived since the last run and publish the offer detail over all of them."""
    r = _raw(spark, tables_dir)
    source = stream_path(tables_dir, "offre_pages")
    dest, checkpoint = _stream_paths(spark, "landed_pages", source)
    stream = spark.readStream.schema(r.offre_pages.schema).parquet(source)
    offer_streams.load_by_file(
        stream, lambda pages: read_offer_pages(pages, offer_streams.FILE), dest, checkpoint, by=["run_date"]
    )
    schema = read_offer_pages(r.offre_pages).schema
    landed = spark.read.schema(schema).parquet(dest) if path_exists(spark, dest) else spark.createDataFrame([], schema)
    r._read["offres"] = split_landed(landed)[0].select(*OFFER_RAW_SCHEMA.fieldNames())
    return _warehouse(spark).write_table(_detail(r), "marts", "mart_offer_detail_from_pages")


def offer_page_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List every field of the landed API offers, and land them with a column for each.

    Writes ``raw.offers_all_fields`` and, for pages that are not valid JSON, ``raw.offer_pages_unread``.
    """
    pages = _raw(spark, tables_dir).offre_pages
    warehouse = _warehouse(spark)
    found = warehouse.write_table(page_fields(pages), "raw", "offer_page_fields")
    offers, unread = land_all_fields(pages, found)
    warehouse.write_table(offers, "raw", "offers_all_fields")
    warehouse.write_table(unread, "raw", "offer_pages_unread")
    return found.drop("noms")


def offers_of_changed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw offers from files whose columns and types changed; ``raw.offer_file_types`` lists each file's types."""
    tune(spark)
    rows, types = read_changed_files(spark, folder)
    _warehouse(spark).write_table(types, "raw", "offer_file_types")
    return rows


# ---------------------------------------------------------------- raw selections


def extraction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows and distinct offer ids per run and department."""
    raw = _raw(spark, tables_dir).offres
    return raw.groupBy("run_date", "departement").agg(
        F.count(F.lit(1)).alias("n_lignes"), F.count_distinct("id_offre").alias("n_offres")
    )


def filter_data_occupations(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir).offres
    return staging.filter_occupations(raw).select(
        "id_offre", "intitule", "code_rome", "entreprise_siret", "run_date"
    )


def valid_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir).offres
    return staging.filter_valid_offers(raw).select(
        "id_offre", "intitule", "lieu_travail_code_postal", "lieu_travail_commune", "run_date"
    )


def active_establishments(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir).etablissements
    return staging.filter_active_establishments(raw).select(
        "siret", "siren", "code_commune", "etat_administratif", "run_date"
    )


def latest_register_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_snapshot(_raw(spark, tables_dir).etablissements)


def offers_in_period(
    spark: SparkSession,
    tables_dir: str,
    lo: dt.date | str | None = DEFAULT_PERIOD[0],
    hi: dt.date | str | None = DEFAULT_PERIOD[1],
) -> DataFrame:
    """Raw offers extracted between ``lo`` and ``hi``; both bounds are required."""
    return partition_range(_raw(spark, tables_dir).offres, "run_date", lo, hi)


def dedupe_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = staging.dedupe_offers_without_description(_raw(spark, tables_dir).offres)
    return kept.select(
        "offre_id",
        "intitule",
        "date_creation",
        "lieu_travail_code_postal",
        "lieu_travail_commune",
        "entreprise_siret",
        "salaire_libelle",
        "type_contrat",
        "code_rome",
        "run_date",
    )


def reposted_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each offer with the job that it belongs to, however often that was posted."""
    return reposts.reposted_offers(staging.dedupe_offers(_raw(spark, tables_dir).offres))


def salary_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.salary_ranges(_raw(spark, tables_dir).offres)


def salary_text_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the salary texts of offers, partners' included, that the grammar reads, and the forms that it doesn't."""
    r = _raw(spark, tables_dir)
    own = staging.dedupe_offers_without_description(r.offres).select("salaire_libelle")
    return salary_texts.salary_text_coverage(own.union(r.offres_partenaires.select("salaire_libelle")))


def normalize_postal_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.normalize_postal_codes(_raw(spark, tables_dir).offres)


# ---------------------------------------------------------------- specified staging


def stage_offers_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _offers_full(_raw(spark, tables_dir))


def stage_establishments_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sites_full(_raw(spark, tables_dir))


def stage_legal_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _units(_raw(spark, tables_dir))


def stage_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_regions(_raw(spark, tables_dir).geo_regions)


def stage_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_departments(_raw(spark, tables_dir).geo_departements)


def stage_communes_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _communes_full(_raw(spark, tables_dir))


def commune_postal_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.commune_postal_codes(_raw(spark, tables_dir).geo_communes_api)


# ---------------------------------------------------------------- enrichment


def offers_with_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _raw(spark, tables_dir)
    return enrich.offers_with_company(_offers_full(r), _sites_full(r), _units(r))


def offers_with_employer_at_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged offers with their employer as the register knew it when they were published.

    The register's history is written first, each version with the period in which it holds.
    """
    r = _raw(spark, tables_dir)
    warehouse = _warehouse(spark)
    sites = warehouse.write_table(register_history.site_history(r.etablissements), "intermediate", "site_history")
    units = warehouse.write_table(register_history.unit_history(r.unites_legales), "intermediate", "unit_history")
    return register_history.offers_with_employer_at_publication(_offers_full(r), sites, units)


def offers_with_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _raw(spark, tables_dir)
    return enrich.offers_with_geography(
        _offers_full(r),
        _communes_full(r),
        staging.stage_departments(r.geo_departements),
        staging.stage_regions(r.geo_regions),
    )


def establishment_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _raw(spark, tables_dir)
    return enrich.establishment_locations(_sites_full(r), _communes_full(r))


def label_sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _raw(spark, tables_dir)
    return enrich.label_sectors(_units(r), r.naf_labels)


def fuzzy_company_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers without a SIRET matched to a site by company name at the same place."""
    r = _raw(spark, tables_dir)
    offers = (
        _offers_full(r)
        .where(F.col("siret").isNull() | (F.col("siret") == ""))
        .select("offre_id", company_name_key("entreprise_nom").alias("name"), "code_postal", "code_commune")
        .where(F.col("name") != "")
    )
    units = _units(r).select("siren", "denomination")
    sites = (
        _sites_full(r)
        .join(units, "siren", "left")
        .select("siret", "siren", company_name_key("denomination").alias("name"), "code_postal", "code_commune")
        .where(F.col("name") != "")
    )
    return fuzzy.fuzzy_match_company(offers, sites)


def offer_detail_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the offer detail mart once as a table and return it as read back."""
    detail = _detail(_raw(spark, tables_dir))
    return _warehouse(spark).write_table(detail, "marts", "mart_offer_detail")


def write_clustered_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the detail mart partitioned by month and sorted by department and industry; returns its main columns."""
    detail = _detail(_raw(spark, tables_dir))
    path = f"{work_root(spark)}/warehouse/marts/offer_detail_by_month"
    write_clustered(detail, path, ["mois"], ["code_departement", "code_naf"], ["offre_id"])
    # Types are given, as an empty mart has no files to read them from.
    return spark.read.schema(detail.schema).parquet(path).select(
        "offre_id", "mois", "code_departement", "code_naf", "type_contrat", "salaire_annuel"
    )


# ---------------------------------------------------------------- dashboard


def _over_detail(fn):
    """A job over the offer detail: a published one if given, else built from the raw tables."""

    def job(spark: SparkSession, tables_dir: str, detail: DataFrame | None = None) -> DataFrame:
        return fn(_detail(_raw(spark, tables_dir)) if detail is None else detail)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


offers_by_department = _over_detail(dashboard.offers_by_department)
offers_by_sector = _over_detail(dashboard.offers_by_sector)
offers_by_month = _over_detail(dashboard.offers_by_month)
offers_by_region = _over_detail(dashboard.offers_by_region)
offers_by_employer = _over_detail(dashboard.offers_by_employer)
coverage_kpis = _over_detail(dashboard.coverage_kpis)
contract_mix = _over_detail(dashboard.contract_mix)
company_size_mix = _over_detail(dashboard.company_size_mix)
legal_category_mix = _over_detail(dashboard.legal_category_mix)
salary_boxplot = _over_detail(dashboard.salary_boxplot)
median_salary_breakdown = _over_detail(dashboard.median_salary_breakdown)
approx_salary_quantiles = _over_detail(dashboard.approx_salary_quantiles)
match_rates = _over_detail(dashboard.match_rates)
top_departments = _over_detail(dashboard.top_departments)
top_regions = _over_detail(dashboard.top_regions)
top_sectors = _over_detail(dashboard.top_sectors)
top_employers_by_region = _over_detail(dashboard.top_employers_by_region)
monthly_offers_by_region = _over_detail(dashboard.monthly_offers_by_region)
offers_by_commune_map = _over_detail(dashboard.offers_by_commune_map)
offers_by_occupation = _over_detail(dashboard.offers_by_occupation)
employer_site_concentration = _over_detail(dashboard.employer_site_concentration)
contract_mix_by_region = _over_detail(dashboard.contract_mix_by_region)
salary_by_company_size = _over_detail(dashboard.salary_by_company_size)
salary_by_region_and_sector = _over_detail(market.salary_by_region_and_sector)
employer_monthly_offers = _over_detail(market.employer_monthly_offers)


def offers_by_resolved_employer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers per company, counting those whose employer is known only by name and place."""
    r = _raw(spark, tables_dir)
    return market.offers_by_resolved_employer(_detail(r), fuzzy_company_match(spark, tables_dir), _units(r))


def quarterly_market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarterly report and return it as read back."""
    report = market.quarterly_market_report(_detail(_raw(spark, tables_dir)))
    return _warehouse(spark).write_table(report, "marts", "quarterly_market_report")


def offers_near_communes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers and median salary within 30 km of each commune."""
    r = _raw(spark, tables_dir)
    return nearby.offers_near_communes(_detail(r), _communes_full(r))


def coverage_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the offers of any period cover; writes ``marts.coverage_by_day`` and answers from it alone."""
    days = coverage.daily_coverage(_detail(_raw(spark, tables_dir)))
    return coverage.coverage_by_period(_warehouse(spark).write_table(days, "marts", "coverage_by_day"))


def dashboard_figures_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the dashboard's figures up to date with the runs since the last call, and list all that ever changed."""
    r = _raw(spark, tables_dir)
    name = hashlib.sha256(tables_dir.encode()).hexdigest()[:16]
    store = DashboardFigures(spark, f"{work_root(spark)}/figures/{name}")
    new = store.after_last_run(r.offres)
    runs = new.agg(F.min("run_date"), F.max("run_date")).first()
    store.load_runs(_detail_of(r, staging.offer_versions(new), ["run_date", "valid"]), *runs)
    return store.figures()


def publish_dashboard_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the offer detail and its three aggregates, and compare the offers that they count."""
    wh = _warehouse(spark)
    detail = _detail(_raw(spark, tables_dir))
    keys = ["mois", "code_departement", "code_naf"]
    clustered = detail.repartitionByRange(*keys, F.xxhash64("offre_id")).sortWithinPartitions(*keys)
    detail = wh.write_table(clustered, "marts", "mart_offres_detail")
    total = detail.count()
    rows = [("mart_offres_detail", total, total, True)]
    marts = {"departement": dashboard.offers_by_department, "secteur": dashboard.offers_by_sector,
             "mois": dashboard.offers_by_month}
    for name, aggregate in marts.items():
        table = wh.write_table(aggregate(detail), "marts", f"mart_offres_par_{name}")
        lines, offers = table.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_offres"), F.lit(0))).first()
        rows.append((f"mart_offres_par_{name}", lines, offers, offers == total))
    return spark.createDataFrame(rows, "mart string, n_lignes bigint, n_offres bigint, coherent boolean")


def salary_histogram(spark: SparkSession, tables_dir: str, width: float = DEFAULT_HISTOGRAM_WIDTH) -> DataFrame:
    return dashboard.salary_histogram(_detail(_raw(spark, tables_dir)), width)


def slice_offers(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Dashboard cross-filter; defaults to April-June 2024, CDI and CDD."""
    args = dict(DEFAULT_SLICE) if not filters else filters
    sliced = dashboard.slice_offers(_detail(_raw(spark, tables_dir)), **args)
    return sliced.select(
        "offre_id", "date_publication", "code_region", "code_departement", "code_naf", "type_contrat"
    )


# ---------------------------------------------------------------- histories


def offer_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each offer stayed online and how late it was first extracted."""
    return history.offer_lifetimes(_raw(spark, tables_dir).offres)


def salary_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers whose salary text changed between daily runs."""
    return history.salary_revisions(_raw(spark, tables_dir).offres)


def publication_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after creation offers are first extracted, per department."""
    return history.publication_delays(_raw(spark, tables_dir).offres)


def closed_employer_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers still published by employers whose site closed in the newest snapshot."""
    r = _raw(spark, tables_dir)
    return history.closed_employer_offers(_offers_full(r), r.etablissements)


def open_offers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers online and new offers per day and department."""
    return market.open_offers_by_day(_raw(spark, tables_dir).offres)


def reconcile_landed_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers that the API pages or the flat extract lost, or that differ between them."""
    r = _raw(spark, tables_dir)
    return landing.reconcile_landed_offers(split_landed(read_offer_pages(r.extract_pages))[0], r.offres)


def register_state_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register sites that changed state or industry between consecutive snapshots."""
    return history.register_state_changes(_raw(spark, tables_dir).etablissements)


def offer_terms_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and word pairs by the share of a quarter's offers that use them, and how that changed.

    The counts are written first, to ``intermediate.offer_terms``.
    """
    counts = offer_terms.count_terms(staging.offer_descriptions(_raw(spark, tables_dir).offres))
    return offer_terms.term_trends(_warehouse(spark).write_table(counts, "intermediate", "offer_terms"))


# ---------------------------------------------------------------- costs


def cost_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    return costs.cost_by_service(_raw(spark, tables_dir).billing)


def cost_over_time(spark: SparkSession, tables_dir: str, grains: Sequence[str] = costs.GRAINS) -> DataFrame:
    return costs.cost_over_time(_raw(spark, tables_dir).billing, grains)


def cost_projection(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_COST_DAY) -> DataFrame:
    return costs.cost_projection(_raw(spark, tables_dir).billing, as_of)


def budget_overruns(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _raw(spark, tables_dir)
    return costs.budget_overruns(r.billing, r.budgets)


def monthly_cost_vs_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _raw(spark, tables_dir)
    return costs.monthly_cost_vs_budget(r.billing, r.budgets)


# ---------------------------------------------------------------- files


def retention_plan(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_RETENTION_AS_OF) -> DataFrame:
    return lifecycle.retention_plan(_raw(spark, tables_dir).file_inventory, as_of)


def landing_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which scheduled loads of each source arrived, came empty or are missing."""
    return landing.landing_completeness(_raw(spark, tables_dir).file_inventory)


def check_file_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed text files against the sizes and checksums that their sources announced."""
    r = _raw(spark, tables_dir)
    content = F.coalesce("content", F.lit(""))
    landed = r.landed_files.select("path", F.octet_length(content).cast("long").alias("length"), F.sha2(content, 256).alias("sha256"))
    return lifecycle.check_file_integrity(landed, r.file_manifest)


def sensitive_columns(spark: SparkSession, tables_dir: str, tables: Sequence[str] = LAKE_TABLES) -> DataFrame:
    """Which columns of the raw tables hold SIRETs or company names, also inside longer texts."""
    r = _raw(spark, tables_dir)
    # Read with the types of their files, so that columns outside the declared schemas are searched too.
    found = {name: spark.read.parquet(table_path(tables_dir, name)) for name in tables}
    return sensitive.sensitive_columns(found, r.unites_legales)


# ---------------------------------------------------------------- quality


def _check_inputs(r: RawTables):
    return _offers_full(r), _sites_full(r), _communes_full(r)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_not_null(*_check_inputs(_raw(spark, tables_dir)))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _raw(spark, tables_dir)
    return checks.check_unique(r.offres, r.etablissements, r.geo_communes_api)


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _raw(spark, tables_dir)
    return checks.check_accepted_values(r.offres, r.etablissements)


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    offers, sites, communes = _check_inputs(_raw(spark, tables_dir))
    return checks.check_relationships(offers, communes, sites)


def check_salary_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_salary_range(_offers_full(_raw(spark, tables_dir)))


def _marts_for_totals(detail: DataFrame) -> dict[str, DataFrame]:
    return {
        "offers_by_department": dashboard.offers_by_department(detail),
        "offers_by_region": dashboard.offers_by_region(detail),
        "offers_by_sector": dashboard.offers_by_sector(detail),
        "offers_by_month": dashboard.offers_by_month(detail),
    }


def check_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the dashboard aggregates against a written copy of the offer detail."""
    detail = _warehouse(spark).write_table(_detail(_raw(spark, tables_dir)), "intermediate", "checked_offer_detail")
    return checks.check_totals(detail, _marts_for_totals(detail))


def check_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _raw(spark, tables_dir)
    return checks.check_row_counts(
        {
            "geo_regions": r.geo_regions,
            "geo_departements": r.geo_departements,
            "geo_communes_api": r.geo_communes_api,
        }
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the staged tables and the detail mart once, run every check, write the report."""
    r = _raw(spark, tables_dir)
    wh = _warehouse(spark)
    offers = wh.write_table(_offers_full(r), "staging", "stg_offers_full")
    sites = wh.write_table(_sites_full(r), "staging", "stg_establishments_full")
    communes = wh.write_table(_communes_full(r), "staging", "stg_communes_full")
    units = wh.write_table(_units(r), "staging", "stg_legal_units")
    detail = wh.write_table(
        enrich.offer_detail(
            offers,
            sites,
            units,
            communes,
            staging.stage_departments(r.geo_departements),
            staging.stage_regions(r.geo_regions),
            r.naf_labels,
        ),
        "intermediate",
        "checked_offer_detail",
    )
    results = {
        "check_not_null": checks.check_not_null(offers, sites, communes),
        "check_unique": checks.check_unique(r.offres, r.etablissements, r.geo_communes_api),
        "check_accepted_values": checks.check_accepted_values(r.offres, r.etablissements),
        "check_relationships": checks.check_relationships(offers, communes, sites),
        "check_salary_range": checks.check_salary_range(offers),
        "check_totals": checks.check_totals(detail, _marts_for_totals(detail)),
        "check_row_counts": checks.check_row_counts(
            {
                "geo_regions": r.geo_regions,
                "geo_departements": r.geo_departements,
                "geo_communes_api": r.geo_communes_api,
            }
        ),
    }
    report = checks.quality_report(spark, results)
    return wh.write_table(report, "marts", "quality_report")
