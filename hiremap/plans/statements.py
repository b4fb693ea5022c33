"""Plain-SQL statements of what the jobs return, used to test them.

Each statement is DuckDB SQL over the raw tables, each registered as a view under
its own name (``offres``, ``etablissements``, ...). Tests run a job on Spark and
its statement on DuckDB and compare the results. The statements are written from
the rules the jobs implement, independently of the Spark code: window functions
instead of keyed aggregation, ``strip_accents`` instead of the translate table, a
second regular-expression engine for the text rules.

The small helpers below only spell out repeated SQL expressions.
"""

from __future__ import annotations

# White_Space characters, as a regular-expression class body.
_WS = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def _id(x: str) -> str:
    return (
        f"regexp_replace(regexp_replace({x}, '[ \\t\\n\\f\\r]', '', 'g'), "
        f"'^[{_WS}]+|[{_WS}]+$', '', 'g')"
    )


def _label(x: str) -> str:
    return (
        f"upper(regexp_replace(regexp_replace({x}, '[ \\t\\n\\f\\r''\\x{{2019}}-]+', ' ', 'g'), "
        f"'^[{_WS}]+|[{_WS}]+$', '', 'g'))"
    )


def _fold(x: str) -> str:
    return f"strip_accents({_label(x)})"


def _code(x: str) -> str:
    v = f"upper({_id(x)})"
    return (
        f"(case when regexp_full_match({v}, '[0-9]{{4}}') then '0' || {v} "
        f"when regexp_full_match({v}, '[0-9]{{5}}|2[AB][0-9]{{3}}') then {v} end)"
    )


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def _trim_null(x: str) -> str:
    return f"nullif({_trim(x)}, '')"


def _utc_date(x: str) -> str:
    return f"(date '1970-01-01' + (epoch_us({x}) // 86400000000)::INTEGER)"


def _latest(table: str) -> str:
    return f"(select * from {table} where run_date = (select max(run_date) from {table}))"


STAGE_OFFERS = f"""
select {_id('id_offre')} as offre_id,
       {_label('intitule')} as intitule_poste,
       {_fold('intitule')} as intitule_poste_normalized,
       {_id('entreprise_siret')} as siret,
       {_id('lieu_travail_code_postal')} as code_postal,
       {_utc_date('date_creation')} as date_publication,
       {_label('type_contrat')} as type_contrat,
       {_fold('type_contrat')} as type_contrat_normalized
from offres
where {_id('id_offre')} <> ''
"""

STAGE_ESTABLISHMENTS = f"""
select {_id('siret')} as siret,
       {_id('siren')} as siren,
       {_label('nomenclature_activite_principale')} as code_naf,
       {_label('libelle_commune')} as commune,
       {_fold('libelle_commune')} as commune_normalized,
       {_id('code_postal')} as code_postal
from etablissements
where {_id('siret')} <> ''
"""

STAGE_COMMUNES = f"""
select {_id('code_postal')} as code_postal,
       {_id('code_insee')} as code_insee,
       {_label('nom_commune')} as commune,
       {_fold('nom_commune')} as commune_normalized,
       {_label('region')} as region,
       {_fold('region')} as region_normalized
from geo_communes
where {_id('code_postal')} <> ''
"""

ENRICHED_OFFERS = f"""
with o as ({STAGE_OFFERS}), s as ({STAGE_ESTABLISHMENTS}), g as ({STAGE_COMMUNES})
select o.offre_id, o.intitule_poste, o.type_contrat, o.date_publication, o.siret,
       s.siren, s.code_naf, coalesce(s.commune, g.commune) as commune, g.region
from o
left join s on s.siret = o.siret
left join g on g.code_postal = o.code_postal
"""

OFFERS_BY_REGION_CONTRACT = f"""
with m as ({ENRICHED_OFFERS})
select region, type_contrat, count(distinct offre_id) as n_offres
from m group by region, type_contrat
"""

EXTRACTION_COUNTS = """
select run_date, departement, count(*) as n_lignes, count(distinct id_offre) as n_offres
from offres group by run_date, departement
"""

FILTER_DATA_OCCUPATIONS = """
select id_offre, intitule, code_rome, entreprise_siret, run_date
from offres where trim(code_rome) in ('M1811', 'M1805', 'M1810')
"""

VALID_OFFERS = f"""
select id_offre, intitule, lieu_travail_code_postal, lieu_travail_commune, run_date
from offres
where {_label('intitule')} <> ''
  and ({_code('lieu_travail_code_postal')} is not null or {_code('lieu_travail_commune')} is not null)
"""

ACTIVE_ESTABLISHMENTS = """
select siret, siren, code_commune, etat_administratif, run_date
from etablissements where etat_administratif = 'A'
"""

LATEST_REGISTER_SNAPSHOT = f"select * from {_latest('etablissements')}"

OFFERS_IN_PERIOD = """
select * from offres where run_date between date '2024-03-01' and date '2024-03-31'
"""

_OFFER_RAW_ORDER = ", ".join(
    f"{c} asc nulls first"
    for c in (
        "id_offre",
        "intitule",
        "description",
        "lieu_travail_code_postal",
        "lieu_travail_commune",
        "entreprise_nom",
        "entreprise_siret",
        "salaire_libelle",
        "salaire_complement1",
        "type_contrat",
        "code_rome",
        "appellation_libelle",
        "departement",
    )
)

DEDUPED_OFFER_ROWS = f"""
select * exclude (rn) from (
  select {_id('id_offre')} as offre_id, *,
         row_number() over (partition by {_id('id_offre')}
                            order by run_date desc nulls last, date_creation desc nulls last,
                                     {_OFFER_RAW_ORDER}) as rn
  from offres where {_id('id_offre')} <> ''
) where rn = 1
"""

DEDUPE_OFFERS = f"""
select offre_id, intitule, date_creation, lieu_travail_code_postal, lieu_travail_commune,
       entreprise_siret, salaire_libelle, type_contrat, code_rome, run_date
from ({DEDUPED_OFFER_ROWS})
"""

_NUM = "([0-9]+(\\.[0-9]+)?)"


def _salary_text(x: str) -> str:
    t = f"lower({x})"
    t = f"regexp_replace({t}, '[\\x{{A0}}\\x{{202F}}]', ' ', 'g')"
    join = "'([0-9]) ([0-9]{3})([^0-9]|$)'"
    t = f"regexp_replace({t}, {join}, '\\1\\2\\3', 'g')"
    t = f"regexp_replace({t}, {join}, '\\1\\2\\3', 'g')"
    return f"regexp_replace({t}, '([0-9]),([0-9])', '\\1.\\2', 'g')"


def _salary_ranges(texts: str) -> str:
    return f"""
with d as (select distinct salaire_libelle from {texts} where salaire_libelle is not null),
t as (select salaire_libelle, {_salary_text('salaire_libelle')} as t from d),
p as (
  select salaire_libelle, t,
    case when regexp_matches(t, 'horaire|heure') then 'hour'
         when regexp_matches(t, 'mensuel')
           or regexp_matches(regexp_replace(t, 'sur\\s+[0-9]+\\s+mois', ' ', 'g'), 'mois') then 'month'
         when regexp_matches(t, 'annuel') or regexp_matches(t, '\\ban\\b')
           or regexp_matches(t, '[0-9]\\s*k([^a-z]|$)') then 'year' end as periode,
    coalesce(try_cast(regexp_extract(t, 'sur\\s+([0-9]+)\\s+mois', 1) as integer), 12) as payments,
    regexp_matches(t, '€|euro') as has_currency,
    try_cast(nullif(regexp_extract(t, '{_NUM}', 1), '') as decimal(24,4)) as first_num,
    try_cast(nullif(regexp_extract(t, '(à|-|\\bet\\b)\\s*{_NUM}', 2), '') as decimal(24,4)) as second_num,
    case when regexp_matches(t, '[0-9]\\s*k([^a-z]|$)') then 1000 else 1 end as scale
  from t
),
f as (
  select *, case periode when 'hour' then 1820 when 'month' then payments when 'year' then 1 end as factor,
         periode is not null and has_currency and first_num is not null as usable
  from p
)
select salaire_libelle, periode as salaire_periode,
       case when usable then cast(first_num * scale * factor as double) end as salaire_annuel_min,
       case when usable then cast(coalesce(second_num, first_num) * scale * factor as double) end
         as salaire_annuel_max
from f
"""


SALARY_RANGES = _salary_ranges("offres")

_SALARY_TEXTS = f"""(
  select salaire_libelle from ({DEDUPED_OFFER_ROWS}) where salaire_libelle is not null
  union all select salaire_libelle from offres_partenaires where salaire_libelle is not null)"""

_SALARY_FORM = (
    "regexp_replace(trim(regexp_replace(lower(salaire_libelle), '[ \\t\\n\\f\\r\\x{A0}\\x{202F}]+', ' ', 'g'), ' '), "
    "'[0-9]+([ .,][0-9]+)*', '0', 'g')"
)

SALARY_TEXT_COVERAGE = f"""
with texts as {_SALARY_TEXTS},
r as ({_salary_ranges('texts')}),
f as (
  select case when salaire_annuel_min is null then {_SALARY_FORM} end as forme,
         case when salaire_annuel_min is null then salaire_libelle end as exemple, 1 as n
  from texts join r using (salaire_libelle)
  union all select null, null, 0
)
select forme, min(exemple) as exemple, sum(n)::bigint as n_offres,
       sum(n) / nullif((select count(*) from texts), 0) as part
from f group by forme
"""

NORMALIZE_POSTAL_CODES = f"""
select code_brut, {_code('code_brut')} as code_postal
from (select distinct lieu_travail_code_postal as code_brut from offres
      where lieu_travail_code_postal is not null)
"""

STAGE_OFFERS_FULL = f"""
with k as ({DEDUPED_OFFER_ROWS}),
s as (select salaire_libelle, salaire_periode, salaire_annuel_min, salaire_annuel_max
      from ({SALARY_RANGES}))
select k.offre_id,
       {_label('k.intitule')} as intitule_poste,
       {_fold('k.intitule')} as intitule_poste_normalized,
       {_id('k.entreprise_siret')} as siret,
       {_code('k.lieu_travail_code_postal')} as code_postal,
       {_code('k.lieu_travail_commune')} as code_commune,
       {_utc_date('k.date_creation')} as date_publication,
       {_label('k.type_contrat')} as type_contrat,
       {_fold('k.type_contrat')} as type_contrat_normalized,
       {_id('k.code_rome')} as code_rome,
       k.entreprise_nom,
       s.salaire_periode, s.salaire_annuel_min, s.salaire_annuel_max,
       k.run_date
from k left join s on s.salaire_libelle = k.salaire_libelle
where {_label('k.intitule')} <> ''
  and ({_code('k.lieu_travail_code_postal')} is not null or {_code('k.lieu_travail_commune')} is not null)
"""

_WORDS = "regexp_extract_all({}, '[\\p{{L}}\\p{{Nd}}]+')".format(_fold("k.description"))

OFFER_TERMS_BY_QUARTER = f"""
with o as (
  select offre_id, date_trunc('quarter', s.date_publication)::date as trimestre, {_WORDS} as mots
  from ({STAGE_OFFERS_FULL}) s join ({DEDUPED_OFFER_ROWS}) k using (offre_id)
  where s.date_publication is not null
),
places as (select offre_id, trimestre, mots, unnest(range(1, len(mots) + 1)) as i from o),
terms as (
  select offre_id, trimestre, mots[i] as terme from places
  union select offre_id, trimestre, mots[i] || ' ' || mots[i + 1] from places where i < len(mots)
),
totals as (select trimestre, count(*) as offres from o group by trimestre),
shares as (
  select trimestre, terme, count(*) as n_offres, count(*) / any_value(offres) as part
  from terms join totals using (trimestre) group by trimestre, terme
)
select s.trimestre, s.terme, s.n_offres, s.part,
       case when t.offres is not null then s.part - coalesce(b.part, 0) end as evolution
from shares s
left join totals t on t.trimestre = s.trimestre - interval 3 month
left join shares b on b.trimestre = s.trimestre - interval 3 month and b.terme = s.terme
"""

STAGE_ESTABLISHMENTS_FULL = f"""
with a as (
  select distinct * from {_latest('etablissements')}
  where trim(etat_administratif) = 'A' and {_id('siret')} <> ''
),
r as (
  select *, row_number() over (
    partition by {_id('siret')}
    order by siren asc nulls first, nomenclature_activite_principale asc nulls first,
             libelle_commune asc nulls first, code_postal asc nulls first,
             code_commune asc nulls first, etat_administratif asc nulls first,
             date_debut asc nulls first, run_date asc nulls first) as rn
  from a
)
select {_id('siret')} as siret, {_id('siren')} as siren,
       {_label('nomenclature_activite_principale')} as code_naf,
       {_label('libelle_commune')} as commune,
       {_id('code_postal')} as code_postal, {_id('code_commune')} as code_commune,
       trim(etat_administratif) as etat_administratif, run_date
from r where rn = 1
"""

_NAF = "regexp_replace(upper(regexp_replace(activite_principale, '[" + _WS + "]+', '', 'g')), '^([0-9]{2})([0-9]{2}[A-Z])$', '\\1.\\2')"

STAGE_LEGAL_UNITS = f"""
with r as (
  select *, row_number() over (
    partition by {_id('siren')}
    order by denomination asc nulls first, categorie_juridique asc nulls first,
             activite_principale asc nulls first, tranche_effectifs asc nulls first,
             etat_administratif asc nulls first, run_date asc nulls first) as rn
  from {_latest('unites_legales')} where {_id('siren')} <> ''
)
select {_id('siren')} as siren, {_trim_null('denomination')} as denomination,
       {_trim_null('categorie_juridique')} as categorie_juridique,
       {_NAF} as code_naf,
       {_trim_null('tranche_effectifs')} as tranche_effectifs,
       trim(etat_administratif) as etat_administratif
from r where rn = 1
"""

STAGE_REGIONS = "select trim(code) as code_region, nom as region from geo_regions"

STAGE_DEPARTMENTS = """
select trim(code) as code_departement, nom as departement, trim(codeRegion) as code_region
from geo_departements
"""

STAGE_COMMUNES_FULL = """
select code as code_commune, nom as commune, codeDepartement as code_departement,
       codeRegion as code_region, population, codesPostaux as codes_postaux,
       case when len(centre.coordinates) >= 2 then centre.coordinates[2] end as latitude,
       case when len(centre.coordinates) >= 2 then centre.coordinates[1] end as longitude
from geo_communes_api
"""

COMMUNE_POSTAL_CODES = """
select code as code_commune, unnest(case when len(codesPostaux) > 0 then codesPostaux else [null] end)
       as code_postal
from geo_communes_api
"""

OFFERS_WITH_COMPANY = f"""
with o as ({STAGE_OFFERS_FULL}), s as ({STAGE_ESTABLISHMENTS_FULL}), u as ({STAGE_LEGAL_UNITS})
select o.offre_id, o.siret, s.siren, u.denomination, u.code_naf, u.categorie_juridique,
       u.tranche_effectifs, s.siret is not null as has_siret_match
from o left join s on s.siret = o.siret left join u on u.siren = s.siren
"""

GEOGRAPHY = f"""
select c.code_commune, c.commune, c.code_departement, d.departement, c.code_region, r.region,
       c.latitude, c.longitude
from ({STAGE_COMMUNES_FULL}) c
left join ({STAGE_DEPARTMENTS}) d on d.code_departement = c.code_departement
left join ({STAGE_REGIONS}) r on r.code_region = c.code_region
"""

OFFERS_WITH_GEOGRAPHY = f"""
with o as ({STAGE_OFFERS_FULL}), g as ({GEOGRAPHY})
select o.offre_id, o.code_commune, g.commune, g.code_departement, g.departement, g.code_region,
       g.region, g.latitude, g.longitude, g.code_commune is not null as has_geo_match
from o left join g on g.code_commune = o.code_commune
"""

ESTABLISHMENT_LOCATIONS = f"""
with s as ({STAGE_ESTABLISHMENTS_FULL}), c as ({STAGE_COMMUNES_FULL})
select s.siret, s.code_commune, c.code_departement, c.code_region, c.latitude, c.longitude
from s left join c on c.code_commune = s.code_commune
"""

LABEL_SECTORS = f"""
with u as ({STAGE_LEGAL_UNITS})
select u.siren, u.code_naf, coalesce(l.libelle_naf, u.code_naf) as libelle_naf
from u left join naf_labels l on l.code_naf = u.code_naf
"""

OFFER_DETAIL = f"""
with o as ({STAGE_OFFERS_FULL}), s as ({STAGE_ESTABLISHMENTS_FULL}), u as ({STAGE_LEGAL_UNITS}),
g as ({GEOGRAPHY})
select o.offre_id, o.intitule_poste, o.type_contrat, o.code_rome, o.date_publication,
       date_trunc('month', o.date_publication)::DATE as mois,
       o.siret, s.siren, u.denomination, u.code_naf,
       coalesce(l.libelle_naf, u.code_naf) as libelle_naf,
       u.categorie_juridique, u.tranche_effectifs, s.siret is not null as has_siret_match,
       o.code_postal, o.code_commune, g.commune, g.code_departement, g.departement,
       g.code_region, g.region, g.latitude, g.longitude, g.code_commune is not null as has_geo_match,
       o.salaire_annuel_min, o.salaire_annuel_max,
       (o.salaire_annuel_min + o.salaire_annuel_max) / 2 as salaire_annuel
from o
left join s on s.siret = o.siret
left join u on u.siren = s.siren
left join g on g.code_commune = o.code_commune
left join naf_labels l on l.code_naf = u.code_naf
"""


def _over_detail(select: str) -> str:
    return f"with detail as ({OFFER_DETAIL})\n{select}"


OFFERS_BY_DEPARTMENT = _over_detail(
    """select code_departement, max(departement) as departement, count(*) as n_offres,
       avg(salaire_annuel) as salaire_moyen, median(salaire_annuel) as salaire_median
from detail group by code_departement"""
)

OFFERS_BY_SECTOR = _over_detail(
    "select code_naf, max(libelle_naf) as libelle_naf, count(*) as n_offres from detail group by code_naf"
)

OFFERS_BY_MONTH = _over_detail(
    """select mois, count(*) as n_offres, count(salaire_annuel) as n_avec_salaire,
       avg(salaire_annuel) as salaire_moyen, median(salaire_annuel) as salaire_median
from detail group by mois"""
)

OFFERS_BY_REGION = _over_detail(
    "select code_region, max(region) as region, count(*) as n_offres from detail group by code_region"
)

OFFERS_BY_EMPLOYER = _over_detail(
    """select siren, max(denomination) as denomination, count(*) as n_offres,
       count(distinct siret) as n_sites, count(distinct code_departement) as n_departements,
       median(salaire_annuel) as salaire_median
from detail where siren is not null group by siren"""
)

COVERAGE_KPIS = _over_detail(
    """select count(*) as n_offres, count(distinct code_departement) as n_departements,
       count(distinct siren) as n_entreprises, count(distinct code_region) as n_regions
from detail"""
)


def _share(col: str) -> str:
    return _over_detail(
        f"""select {col}, count(*) as n_offres,
       count(*)::DOUBLE / sum(count(*)) over () as part
from detail group by {col}"""
    )


CONTRACT_MIX = _share("type_contrat")
COMPANY_SIZE_MIX = _share("tranche_effectifs")
LEGAL_CATEGORY_MIX = _share("categorie_juridique")

SALARY_HISTOGRAM = _over_detail(
    """select floor(salaire_annuel / 5000.0) * 5000.0 as bin_min, count(*) as n_offres
from detail where salaire_annuel is not null group by 1"""
)


def _box(dim: str, col: str) -> str:
    return f"""select '{dim}' as dimension, {col} as valeur, count(*) as n,
       min(salaire_annuel) as minimum, quantile_cont(salaire_annuel, 0.25) as q1,
       quantile_cont(salaire_annuel, 0.5) as median, quantile_cont(salaire_annuel, 0.75) as q3,
       max(salaire_annuel) as maximum
from detail where salaire_annuel is not null group by {col}"""


SALARY_BOXPLOT = _over_detail(
    "\nunion all\n".join(
        _box(d, c) for d, c in (("region", "code_region"), ("sector", "code_naf"), ("contract", "type_contrat"))
    )
)

MEDIAN_SALARY_BREAKDOWN = _over_detail(
    """select 'region' as niveau, code_region, null::VARCHAR as code_naf, count(*) as n,
       median(salaire_annuel) as salaire_median
from detail where salaire_annuel is not null group by code_region
union all
select 'sector', null, code_naf, count(*), median(salaire_annuel)
from detail where salaire_annuel is not null group by code_naf
union all
select 'total', null, null, count(*), median(salaire_annuel)
from detail where salaire_annuel is not null"""
)

MATCH_RATES = _over_detail(
    """select count(*) as n_offres, count(*) filter (where has_siret_match) as n_siret_match,
       count(*) filter (where has_geo_match) as n_geo_match,
       case when count(*) > 0 then (count(*) filter (where has_siret_match))::DOUBLE / count(*) end as taux_siret,
       case when count(*) > 0 then (count(*) filter (where has_geo_match))::DOUBLE / count(*) end as taux_geo
from detail"""
)


def _top(code: str, label: str, k: int = 10) -> str:
    return _over_detail(
        f"""select (row_number() over (order by count(*) desc, {code} asc))::INTEGER as rang,
       {code}, max({label}) as {label}, count(*) as n_offres
from detail where {code} is not null group by {code}
order by rang limit {k}"""
    )


TOP_DEPARTMENTS = _top("code_departement", "departement")
TOP_REGIONS = _top("code_region", "region")
TOP_SECTORS = _top("code_naf", "libelle_naf")

TOP_EMPLOYERS_BY_REGION = _over_detail(
    """select code_region, rang, siren, denomination, n_offres from (
  select code_region, siren, max(denomination) as denomination, count(*) as n_offres,
         (row_number() over (partition by code_region order by count(*) desc, siren asc))::INTEGER as rang
  from detail where code_region is not null and siren is not null group by code_region, siren
) where rang <= 5"""
)

MONTHLY_OFFERS_BY_REGION = _over_detail(
    """select code_region, mois, count(*) as n_offres, median(salaire_annuel) as salaire_median
from detail group by code_region, mois"""
)

OFFERS_BY_COMMUNE_MAP = _over_detail(
    """select code_commune, max(commune) as commune, max(code_departement) as code_departement,
       max(latitude) as latitude, max(longitude) as longitude, count(*) as n_offres,
       median(salaire_annuel) as salaire_median
from detail where has_geo_match group by code_commune"""
)

OFFERS_NEAR_COMMUNES = _over_detail(
    """select c.code as code_commune, c.nom as commune, c.codeDepartement as code_departement, count(*) as n_offres,
       median(d.salaire_annuel) as salaire_median
from geo_communes_api c join detail d on 2 * 6371 * asin(sqrt(least(1.0,
  pow(sin(radians(d.latitude - c.centre.coordinates[2]) / 2), 2) + cos(radians(c.centre.coordinates[2]))
  * cos(radians(d.latitude)) * pow(sin(radians(d.longitude - c.centre.coordinates[1]) / 2), 2)))) <= 30
group by all"""
)

SLICE_OFFERS = _over_detail(
    """select offre_id, date_publication, code_region, code_departement, code_naf, type_contrat
from detail
where date_publication between date '2024-04-01' and date '2024-06-30'
  and type_contrat in ('CDI', 'CDD')"""
)

COST_BY_SERVICE = """
select service, sum(cost)::DECIMAL(24,2) as cout_total, count(*) as n_lignes
from billing group by service
"""

_DAY = _utc_date("usage_ts")

COST_OVER_TIME = f"""
select 'day' as grain, {_DAY} as periode, sum(cost)::DECIMAL(24,2) as cout_total from billing group by 2
union all
select 'week', date_trunc('week', {_DAY})::DATE, sum(cost)::DECIMAL(24,2) from billing group by 2
union all
select 'month', date_trunc('month', {_DAY})::DATE, sum(cost)::DECIMAL(24,2) from billing group by 2
"""

COST_PROJECTION = f"""
select service, sum(cost)::DECIMAL(24,2) as cout_mois_a_date,
       sum(cost)::DOUBLE / 15 * 30 as projection
from billing where {_DAY} between date '2024-06-01' and date '2024-06-15'
group by service
"""

BUDGET_OVERRUNS = f"""
with d as (
  select service, {_DAY} as jour, sum(cost)::DECIMAL(24,2) as cout_jour
  from billing where service is not null group by 1, 2
), c as (
  select *, sum(cout_jour) over (partition by service, date_trunc('month', jour)
                                 order by jour rows between unbounded preceding and current row)
            ::DECIMAL(24,2) as cumul_mois
  from d
)
select c.service, c.jour, c.cout_jour, c.cumul_mois, b.monthly_budget
from c join budgets b on b.service = c.service
where c.cumul_mois > b.monthly_budget
"""

MONTHLY_COST_VS_BUDGET = f"""
with m as (
  select service, date_trunc('month', {_DAY})::DATE as mois, sum(cost) as spent
  from billing where service is not null group by 1, 2
), span as (
  select unnest(generate_series(min(date_trunc('month', {_DAY})), max(date_trunc('month', {_DAY})),
                                interval 1 month))::DATE as mois
  from billing
), s as (
  select service from billing where service is not null union select service from budgets
)
select s.service, span.mois, coalesce(m.spent, 0)::DECIMAL(24,2) as cout_total, b.monthly_budget,
       coalesce(m.spent, 0)::DOUBLE / b.monthly_budget::DOUBLE as part
from s cross join span
left join m on m.service = s.service and m.mois = span.mois
left join budgets b on b.service = s.service
"""

RETENTION_PLAN = """
with a as (
  select path, storage_class,
         ((epoch_us(timestamptz '2025-01-01 00:00:00+00') - epoch_us(created_at)) // 86400000000)::INTEGER
           as age_jours
  from file_inventory
)
select path, age_jours,
       case when contains(path, '/raw/geo/') and age_jours >= 90 then 'delete'
            when not contains(path, '/raw/geo/') and age_jours >= 365 then 'delete'
            when storage_class = 'STANDARD' and age_jours >= 30 then 'cold'
            else 'keep' end as action
from a
"""

CHECK_NOT_NULL = f"""
with o as ({STAGE_OFFERS_FULL}), s as ({STAGE_ESTABLISHMENTS_FULL}), c as ({STAGE_COMMUNES_FULL})
select 'stage_offers_full' as table_name, 'offre_id' as column_name, offre_id as cle from o where offre_id is null
union all select 'stage_offers_full', 'intitule_poste', offre_id from o where intitule_poste is null
union all select 'stage_offers_full', 'date_publication', offre_id from o where date_publication is null
union all select 'stage_establishments_full', 'siret', siret from s where siret is null
union all select 'stage_establishments_full', 'siren', siret from s where siren is null
union all select 'stage_communes_full', 'code_commune', code_commune from c where code_commune is null
union all select 'stage_communes_full', 'commune', code_commune from c where commune is null
"""

CHECK_UNIQUE = f"""
select 'offres' as table_name, run_date, {_id('id_offre')} as valeur, count(*) as n_occurrences
from offres where {_id('id_offre')} <> '' group by run_date, valeur having count(*) > 1
union all
select 'etablissements', null::DATE, {_id('siret')}, count(*)
from {_latest('etablissements')} where {_id('siret')} <> '' group by 3 having count(*) > 1
union all
select 'geo_communes_api', null::DATE, code, count(*)
from geo_communes_api where code is not null and code <> '' group by code having count(*) > 1
"""

CHECK_ACCEPTED_VALUES = f"""
select 'type_contrat' as column_name, v as valeur, count(*) as n_lignes from (
  select {_label('type_contrat')} as v from offres where {_id('id_offre')} <> ''
) where v is not null and v not in ('CDI', 'CDD', 'MIS', 'SAI', 'LIB', 'FRA', 'CCE', 'DIN') group by v
union all
select 'etat_administratif', etat_administratif, count(*) from etablissements
where etat_administratif is not null and etat_administratif not in ('A', 'F') group by etat_administratif
"""

CHECK_RELATIONSHIPS = f"""
with o as ({STAGE_OFFERS_FULL}), s as ({STAGE_ESTABLISHMENTS_FULL}), c as ({STAGE_COMMUNES_FULL})
select offre_id, 'commune' as relation, code_commune as valeur from o
where code_commune is not null and code_commune not in (select code_commune from c where code_commune is not null)
union all
select offre_id, 'siret', siret from o
where siret is not null and siret <> '' and siret not in (select siret from s where siret is not null)
"""

CHECK_SALARY_RANGE = f"""
select offre_id, salaire_annuel_min, salaire_annuel_max from ({STAGE_OFFERS_FULL})
where salaire_annuel_min > salaire_annuel_max
"""

CHECK_ROW_COUNTS = """
select * from (
  select 'geo_regions' as table_name, count(*) as n_lignes, 18::BIGINT as minimum, 18::BIGINT as maximum from geo_regions
  union all select 'geo_departements', count(*), 101, 101 from geo_departements
  union all select 'geo_communes_api', count(*), 30000, 40000 from geo_communes_api
) where n_lignes not between minimum and maximum
"""

CURRENT_OFFERS = f"""
select {_id('id_offre')} as offre_id,
       {_label('intitule')} as intitule_poste,
       {_fold('intitule')} as intitule_poste_normalized,
       {_id('entreprise_siret')} as siret,
       {_id('lieu_travail_code_postal')} as code_postal,
       {_utc_date('date_creation')} as date_publication,
       {_label('type_contrat')} as type_contrat,
       {_fold('type_contrat')} as type_contrat_normalized,
       run_date
from ({DEDUPED_OFFER_ROWS})
"""

CLUSTERED_DETAIL = _over_detail(
    "select offre_id, mois, code_departement, code_naf, type_contrat, salaire_annuel from detail"
)

def _total(statement: str) -> str:
    return f"(select sum(n_offres) from ({statement}))"


CHECK_TOTALS = f"""
select mart, total_detail, total_mart from (
  select 'offers_by_department' as mart, (select count(*) from ({OFFER_DETAIL})) as total_detail,
         {_total(OFFERS_BY_DEPARTMENT)}::BIGINT as total_mart
  union all select 'offers_by_region', (select count(*) from ({OFFER_DETAIL})), {_total(OFFERS_BY_REGION)}::BIGINT
  union all select 'offers_by_sector', (select count(*) from ({OFFER_DETAIL})), {_total(OFFERS_BY_SECTOR)}::BIGINT
  union all select 'offers_by_month', (select count(*) from ({OFFER_DETAIL})), {_total(OFFERS_BY_MONTH)}::BIGINT
) where total_detail is distinct from total_mart
"""


def _company_name(x: str) -> str:
    v = f"regexp_replace(upper(strip_accents({x})), '[^A-Z0-9]+', ' ', 'g')"
    v = f"regexp_replace({v}, '\\b(SA|SAS|SASU|SARL|EURL)\\b', ' ', 'g')"
    return f"trim(regexp_replace({v}, ' +', ' ', 'g'))"


# Every offer compared with every site of its place; fine for test-sized tables.
FUZZY_COMPANY_MATCH = f"""
with o as ({STAGE_OFFERS_FULL}), s as ({STAGE_ESTABLISHMENTS_FULL}), u as ({STAGE_LEGAL_UNITS}),
oc as (select offre_id, {_company_name('entreprise_nom')} as n, code_postal, code_commune
       from o where siret is null or siret = ''),
sc as (select s.siret, s.siren, {_company_name('u.denomination')} as n, s.code_postal, s.code_commune
       from s left join u on u.siren = s.siren),
scored as (
  select oc.offre_id, sc.siret, sc.siren,
         1 - levenshtein(oc.n, sc.n) / greatest(length(oc.n), length(sc.n)) as score
  from oc join sc on oc.code_postal = sc.code_postal or oc.code_commune = sc.code_commune
  where oc.n <> '' and sc.n <> ''
),
ranked as (
  select *, row_number() over (partition by offre_id order by score desc, siret, siren) as rn
  from scored where score >= 0.8
)
select offre_id, siret, siren, score, 'name' as match_method from ranked where rn = 1
"""

_CLEAN_OFFER_IDS = f"(select {_id('id_offre')} as offre_id, * from offres where {_id('id_offre')} <> '')"

OFFER_LIFETIMES = f"""
select offre_id, min(date_creation) as date_creation, min(run_date) as premiere_extraction,
       max(run_date) as derniere_extraction, count(distinct run_date) as n_extractions,
       count(*) as n_lignes,
       (max(run_date) - min(run_date) + 1)::INTEGER as jours_en_ligne,
       (min(run_date) - {_utc_date('min(date_creation)')})::INTEGER as delai_premiere_extraction
from {_CLEAN_OFFER_IDS}
group by offre_id
"""

SALARY_REVISIONS = f"""
with r as (select offre_id, run_date, salaire_libelle from {_CLEAN_OFFER_IDS} where salaire_libelle is not null),
firsts as (select offre_id, run_date, salaire_libelle,
                  row_number() over (partition by offre_id order by run_date, salaire_libelle) as rn from r),
lasts as (select offre_id, run_date, salaire_libelle,
                 row_number() over (partition by offre_id order by run_date desc, salaire_libelle desc) as rn from r),
n as (select offre_id, count(distinct salaire_libelle) as n_libelles from r group by offre_id)
select n.offre_id, n.n_libelles, f.run_date as premiere_date, f.salaire_libelle as premier_libelle,
       l.run_date as derniere_date, l.salaire_libelle as dernier_libelle
from n join firsts f on f.offre_id = n.offre_id and f.rn = 1
join lasts l on l.offre_id = n.offre_id and l.rn = 1
where n.n_libelles > 1
"""

REGISTER_STATE_CHANGES = f"""
with s as (
  select {_id('siret')} as siret, {_trim('etat_administratif')} as etat,
         {_label('nomenclature_activite_principale')} as naf, run_date
  from etablissements where {_id('siret')} <> '' and run_date is not null
),
one as (
  select * exclude (rn) from (
    select *, row_number() over (partition by siret, run_date order by etat asc nulls first, naf asc nulls first) as rn
    from s
  ) where rn = 1
),
d as (select run_date, row_number() over (order by run_date) as i from (select distinct run_date from one)),
st as (select one.*, d.i from one join d using (run_date))
select a.siret, a.run_date as ancienne_date, b.run_date as nouvelle_date, a.etat as ancien_etat,
       b.etat as nouvel_etat, a.naf as ancien_naf, b.naf as nouveau_naf
from st a join st b on a.siret = b.siret and b.i = a.i + 1
where a.etat is distinct from b.etat or a.naf is distinct from b.naf
"""

def _salary_by(col: str) -> str:
    return _over_detail(
        f"""
select {col}, count(*) as n_offres, count(*) / sum(count(*)) over () as part,
       count(salaire_annuel) as n_avec_salaire, median(salaire_annuel) as salaire_median
from detail group by {col}
"""
    )


OFFERS_BY_OCCUPATION = _salary_by("code_rome")
SALARY_BY_COMPANY_SIZE = _salary_by("tranche_effectifs")


EMPLOYER_SITE_CONCENTRATION = _over_detail(
    """
, per_site as (
  select siren, siret, max(denomination) as denomination, count(*) as n
  from detail where siren is not null group by siren, siret
), ranked as (
  select *, row_number() over (partition by siren order by n desc, siret asc nulls first) as rn,
         count(*) over (partition by siren) as n_sites, sum(n) over (partition by siren) as n_offres,
         max(denomination) over (partition by siren) as denom
  from per_site
)
select siren, denom as denomination, n_sites, n_offres::BIGINT as n_offres, siret as site_principal,
       n as n_offres_site_principal, n / n_offres as part_site_principal
from ranked where rn = 1
"""
)

CLOSED_EMPLOYER_OFFERS = f"""
with o as ({STAGE_OFFERS_FULL}),
newest as (
  select {_id('siret')} as siret, {_trim('etat_administratif')} as etat from {_latest('etablissements')}
),
closed as (
  select siret from newest where siret <> '' group by siret
  having count(*) filter (where etat = 'F') > 0 and count(*) filter (where etat = 'A') = 0
)
select offre_id, siret, intitule_poste, date_publication, run_date
from o where siret in (select siret from closed)
"""

def _held(table: str, key: str, day: str, columns: str) -> str:
    """The version of ``key`` in ``table`` that holds on ``day``: the last that is not later, else the first."""
    order = {
        "etablissements": "siren, nomenclature_activite_principale, libelle_commune, code_postal, code_commune, etat_administratif, date_debut",
        "unites_legales": "denomination, categorie_juridique, activite_principale, tranche_effectifs, etat_administratif",
    }[table]
    nulls_first = ", ".join(f"t.{c.strip()} nulls first" for c in order.split(","))
    column = "siret" if table == "etablissements" else "siren"
    late = f"coalesce(t.run_date > {day}, false)"
    return f"""
left join lateral (select {columns} from {table} t where {_id('t.' + column)} = {key} and {key} <> ''
  order by {late}, case when {late} then t.run_date end, t.run_date desc, {nulls_first} limit 1)"""


OFFERS_WITH_EMPLOYER_AT_PUBLICATION = f"""
select o.offre_id, o.date_publication, o.siret, s.date_registre, s.siren, s.etat_administratif, s.code_naf, u.denomination
from ({STAGE_OFFERS_FULL}) o
{_held('etablissements', 'o.siret', 'o.date_publication', f"""t.run_date as date_registre, {_id('t.siren')} as siren,
  {_trim_null('t.etat_administratif')} as etat_administratif,
  {_NAF.replace('activite_principale', 't.nomenclature_activite_principale')} as code_naf""")} s on true
{_held('unites_legales', 's.siren', 'o.date_publication', f"{_trim_null('t.denomination')} as denomination")} u on true"""


PUBLICATION_DELAYS = f"""
with first as (
  select departement, offre_id, min(run_date) as first_run, min(date_creation) as created
  from {_CLEAN_OFFER_IDS} group by departement, offre_id
)
select departement, (first_run - {_utc_date('created')})::INTEGER as delai_jours, count(*) as n_offres
from first group by all
"""

CONTRACT_MIX_BY_REGION = _over_detail(
    """
select code_region, type_contrat, count(*) as n_offres,
       count(*) / sum(count(*)) over (partition by code_region) as part
from detail group by code_region, type_contrat
"""
)

# Job name -> statement of its result.
JOB_STATEMENTS = {
    "stage_offers": STAGE_OFFERS,
    "stage_establishments": STAGE_ESTABLISHMENTS,
    "stage_communes": STAGE_COMMUNES,
    "enriched_offers": ENRICHED_OFFERS,
    "job_market_mart": ENRICHED_OFFERS,
    "documented_mart": ENRICHED_OFFERS,
    "offers_by_region_contract": OFFERS_BY_REGION_CONTRACT,
    "extraction_counts": EXTRACTION_COUNTS,
    "filter_data_occupations": FILTER_DATA_OCCUPATIONS,
    "valid_offers": VALID_OFFERS,
    "active_establishments": ACTIVE_ESTABLISHMENTS,
    "latest_register_snapshot": LATEST_REGISTER_SNAPSHOT,
    "load_register_snapshot": "select count(*) as rows_loaded, count(distinct run_date) as snapshots from etablissements",
    "naf_label_seed": "select code_naf, libelle_naf from naf_labels",
    "offers_in_period": OFFERS_IN_PERIOD,
    "dedupe_offers": DEDUPE_OFFERS,
    "salary_ranges": SALARY_RANGES,
    "normalize_postal_codes": NORMALIZE_POSTAL_CODES,
    "stage_offers_full": STAGE_OFFERS_FULL,
    "stage_establishments_full": STAGE_ESTABLISHMENTS_FULL,
    "stage_legal_units": STAGE_LEGAL_UNITS,
    "stage_regions": STAGE_REGIONS,
    "stage_departments": STAGE_DEPARTMENTS,
    "stage_communes_full": STAGE_COMMUNES_FULL,
    "commune_postal_codes": COMMUNE_POSTAL_CODES,
    "offers_with_company": OFFERS_WITH_COMPANY,
    "offers_with_employer_at_publication": OFFERS_WITH_EMPLOYER_AT_PUBLICATION,
    "offers_with_geography": OFFERS_WITH_GEOGRAPHY,
    "establishment_locations": ESTABLISHMENT_LOCATIONS,
    "label_sectors": LABEL_SECTORS,
    "offer_detail_mart": OFFER_DETAIL,
    "offers_by_department": OFFERS_BY_DEPARTMENT,
    "offers_by_sector": OFFERS_BY_SECTOR,
    "offers_by_month": OFFERS_BY_MONTH,
    "offers_by_region": OFFERS_BY_REGION,
    "offers_by_employer": OFFERS_BY_EMPLOYER,
    "coverage_kpis": COVERAGE_KPIS,
    "contract_mix": CONTRACT_MIX,
    "company_size_mix": COMPANY_SIZE_MIX,
    "legal_category_mix": LEGAL_CATEGORY_MIX,
    "salary_histogram": SALARY_HISTOGRAM,
    "salary_boxplot": SALARY_BOXPLOT,
    "median_salary_breakdown": MEDIAN_SALARY_BREAKDOWN,
    "match_rates": MATCH_RATES,
    "top_departments": TOP_DEPARTMENTS,
    "top_regions": TOP_REGIONS,
    "top_sectors": TOP_SECTORS,
    "top_employers_by_region": TOP_EMPLOYERS_BY_REGION,
    "monthly_offers_by_region": MONTHLY_OFFERS_BY_REGION,
    "offers_by_commune_map": OFFERS_BY_COMMUNE_MAP,
    "offers_near_communes": OFFERS_NEAR_COMMUNES,
    "slice_offers": SLICE_OFFERS,
    "cost_by_service": COST_BY_SERVICE,
    "cost_over_time": COST_OVER_TIME,
    "cost_projection": COST_PROJECTION,
    "budget_overruns": BUDGET_OVERRUNS,
    "monthly_cost_vs_budget": MONTHLY_COST_VS_BUDGET,
    "retention_plan": RETENTION_PLAN,
    "check_not_null": CHECK_NOT_NULL,
    "check_unique": CHECK_UNIQUE,
    "check_accepted_values": CHECK_ACCEPTED_VALUES,
    "check_relationships": CHECK_RELATIONSHIPS,
    "check_salary_range": CHECK_SALARY_RANGE,
    "check_row_counts": CHECK_ROW_COUNTS,
    "check_totals": CHECK_TOTALS,
    "upsert_offers": CURRENT_OFFERS,
    "maintain_current_offers": CURRENT_OFFERS,
    "ingest_new_offer_files": STAGE_OFFERS,
    "write_clustered_detail": CLUSTERED_DETAIL,
    "fuzzy_company_match": FUZZY_COMPANY_MATCH,
    "offers_by_occupation": OFFERS_BY_OCCUPATION,
    "employer_site_concentration": EMPLOYER_SITE_CONCENTRATION,
    "contract_mix_by_region": CONTRACT_MIX_BY_REGION,
    "salary_by_company_size": SALARY_BY_COMPANY_SIZE,
    "offer_lifetimes": OFFER_LIFETIMES,
    "salary_revisions": SALARY_REVISIONS,
    "register_state_changes": REGISTER_STATE_CHANGES,
    "closed_employer_offers": CLOSED_EMPLOYER_OFFERS,
    "publication_delays": PUBLICATION_DELAYS,
    "salary_text_coverage": SALARY_TEXT_COVERAGE,
    "offer_terms_by_quarter": OFFER_TERMS_BY_QUARTER,
}

_CHECK_NAMES = (
    "check_not_null",
    "check_unique",
    "check_accepted_values",
    "check_relationships",
    "check_salary_range",
    "check_totals",
    "check_row_counts",
)

QUALITY_REPORT = "\nunion all\n".join(
    f"select '{name}' as check_name, count(*) as n_echecs, "
    f"case when count(*) = 0 then 'pass' else 'fail' end as statut from ({JOB_STATEMENTS[name]})"
    for name in _CHECK_NAMES
)
JOB_STATEMENTS["quality_report"] = QUALITY_REPORT


def job_statements() -> dict[str, str]:
    """Job name -> DuckDB statement of its result."""
    return dict(JOB_STATEMENTS)
