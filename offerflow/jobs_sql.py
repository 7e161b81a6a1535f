"""DuckDB SQL stating, for the jobs where SQL can, what each job returns.

Each constant computes, over the landed tables registered as views under
their own names, the same result as the job of the same name with its
default parameters (the latest collection day with landed offers, the
default occupation code and sector id). Tests run them in DuckDB and
compare with the Spark jobs.
"""

from __future__ import annotations

from offerflow import schemas

_FT_DAY = "(select max(run_date) from ft_search_pages where status in (200, 206))"
_AZ_DAY = "(select max(run_date) from az_search_pages where status = 200)"

_FT_STRUCT = ('{"resultats":[{"id":"VARCHAR","romeCode":"VARCHAR","codeNAF":"VARCHAR",'
              '"typeContrat":"VARCHAR","lieuTravail":{"commune":"VARCHAR"},"intitule":"VARCHAR",'
              '"entreprise":{"nom":"VARCHAR"},"dateCreation":"VARCHAR","salaire":{"libelle":"VARCHAR",'
              '"commentaire":"VARCHAR","complement1":"VARCHAR","complement2":"VARCHAR"},'
              '"description":"VARCHAR"}]}')

_AZ_STRUCT = ('{"count":"VARCHAR","results":[{"id":"VARCHAR","title":"VARCHAR",'
              '"company":{"display_name":"VARCHAR"},"location":{"display_name":"VARCHAR"},'
              '"category":{"label":"VARCHAR"},"description":"VARCHAR","created":"VARCHAR",'
              '"salary_max":"VARCHAR","salary_min":"VARCHAR","contract_type":"VARCHAR",'
              '"longitude":"VARCHAR","latitude":"VARCHAR"}]}')


def _num(expr: str) -> str:
    return (f"case when try_cast({expr} as double) is not null "
            f"then cast(try_cast({expr} as double) as varchar) else {expr} end")


# Every FT entry of every day, landed copies counted once.
FT_FLAT_ALL_CTE = f"""
ft_parsed as (
  select page_id, run_date, timezone('UTC', fetched_at) as fetched_at,
         json_transform(body, '{_FT_STRUCT}') as j
  from ft_search_pages where status in (200, 206) and json_valid(body)
),
ft_exploded as (
  select page_id, run_date, fetched_at,
         unnest(j.resultats) as o, generate_subscripts(j.resultats, 1) - 1 as entry_pos
  from ft_parsed
),
ft_flat_all as (
  select distinct on (page_id, entry_pos)
    run_date, page_id, cast(entry_pos as integer) as entry_pos, fetched_at,
    o.id as offer_id, o.romeCode as romeCode, o.codeNAF as codeNaf, o.typeContrat as typeContrat,
    o.lieuTravail.commune as lieuTravail, o.intitule as intitule, o.entreprise.nom as entreprise,
    o.dateCreation as dateCreation,
    concat_ws(' ', coalesce(o.salaire.libelle, 'None'), coalesce(o.salaire.commentaire, 'None'),
              coalesce(o.salaire.complement1, 'None'), coalesce(o.salaire.complement2, 'None')) as salaire,
    replace(coalesce(o.description, ''), chr(10), ' ') as description
  from ft_exploded
)"""

_SEED_VALUES = ", ".join(f"('{c}', '{p}', '{lab}', '{dep}', {i})"
                         for i, (c, p, lab, dep) in enumerate(schemas.COMMUNE_SEEDS))

COMMUNE_CTE = f"""
commune_seed as (
  select * from (values {_SEED_VALUES}) t(code, code_postal, libelle, code_departement, pos)
),
commune_all as (
  select code, code_postal, libelle, code_departement, 0 as src, pos from commune_seed
  union all
  select code, code_postal, libelle, code_departement, 1 as src, list_pos as pos from ft_commune_list
),
commune as (
  select code as code_commune, try_cast(code_postal as integer) as code_postal, libelle, code_departement
  from commune_all where code is not null
  qualify row_number() over (partition by code order by src, pos) = 1
)"""

_WIDTH_CHECKS = ",\n      ".join(
    (f"case when date_creation is not null and not (regexp_matches(substr(date_creation, 1, 10), "
     f"'^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') and try_strptime(substr(date_creation, 1, 10), '%Y-%m-%d') "
     f"is not null and (length(date_creation) = 10 or substr(date_creation, 11, 1) = 'T')) "
     f"then 'date_creation' end")
    if c == "date_creation" else
    f"case when length({c}) > {schemas.OFFRE_WIDTHS[c]} and "
    f"rtrim(substr({c}, {schemas.OFFRE_WIDTHS[c] + 1}), ' ') <> '' then '{c}' end"
    for c in schemas.OFFRE_TEXT_COLUMNS)

_CUT = ",\n    ".join(
    "cast(substr(date_creation, 1, 10) as date) as date_creation" if c == "date_creation" else
    f"case when length({c}) > {schemas.OFFRE_WIDTHS[c]} then substr({c}, 1, {schemas.OFFRE_WIDTHS[c]}) "
    f"else {c} end as {c}"
    for c in schemas.OFFRE_TEXT_COLUMNS)



def _ft_chain(src: str) -> str:
    """Silver, staging and checks over the flat rows of ``src``, per day."""
    return f"""
ft_distinct as (
  select distinct run_date, nullif(romeCode, '') as romeCode, nullif(codeNaf, '') as codeNaf,
    nullif(typeContrat, '') as typeContrat, nullif(lieuTravail, '') as lieuTravail,
    nullif(intitule, '') as intitule, nullif(entreprise, '') as entreprise,
    nullif(dateCreation, '') as dateCreation, nullif(salaire, '') as salaire,
    nullif(description, '') as description
  from {src}
),
ft_silver as (
  select run_date, romeCode, coalesce(codeNaf, '00.00X') as codeNaf, typeContrat,
    coalesce(lieuTravail, '00000') as lieuTravail, intitule, coalesce(entreprise, 'NoName') as entreprise,
    dateCreation, coalesce(salaire, '39800') as salaire, description
  from ft_distinct
),
ft_staged as (
  select run_date, romeCode as code_rome, codeNaf as code_naf, typeContrat as code_contrat,
    lieuTravail as code_commune, intitule, entreprise as nom_entreprise, dateCreation as date_creation,
    salaire, description as description_
  from ft_silver
),
ft_checked as (
  select *, list_filter([
      {_WIDTH_CHECKS}
    ], lambda x: x is not null) as violations
  from ft_staged
)"""


def _ft_day_cte(day: str) -> str:
    """One FT day from landed pages to the published offer table."""
    return FT_FLAT_ALL_CTE + "," + COMMUNE_CTE + f""",
ft_flat as (select * from ft_flat_all where run_date = {day}),""" + _ft_chain("ft_flat") + f""",
ft_valid as (select * exclude (violations, run_date) from ft_checked where len(violations) = 0),
offre as (
  select row_number() over () as id_offre,
    {_CUT}
  from ft_valid where code_commune in (select code_commune from commune)
),
secteur as (
  select code as code_naf, libelle from ft_naf_list
  union all select '{schemas.SECTOR_SENTINEL[0]}', '{schemas.SECTOR_SENTINEL[1]}'
),
metier as (select code as code_rome, libelle from ft_rome_list)"""


FT_DAY_CTE = _ft_day_cte(_FT_DAY)

_OFFRE_COLS = "id_offre, " + ", ".join(schemas.OFFRE_TEXT_COLUMNS)

FT_PAGE_FLATTEN_SQL = f"with {FT_FLAT_ALL_CTE} select * from ft_flat_all where run_date = {_FT_DAY}"

FT_BRONZE_CLEAN_SQL = f"with {FT_DAY_CTE} select * exclude (run_date) from ft_silver"

FT_LOAD_REJECTS_SQL = f"with {FT_DAY_CTE} select * exclude (run_date) from ft_checked where len(violations) > 0"

FT_OFFER_PUBLISH_SQL = f"with {FT_DAY_CTE} select {_OFFRE_COLS} from offre"

ORPHAN_COMMUNES_SQL = f"""with {FT_DAY_CTE}
select distinct code_commune from ft_valid
where code_commune is not null and code_commune not in (select code_commune from commune)"""

COMMUNE_DIMENSION_SQL = f"with {COMMUNE_CTE} select * from commune"

COMMUNE_CSV_EXPORT_SQL = f"""with {COMMUNE_CTE}
select pos::bigint as row_pos, code as code_commune, code_postal, libelle, code_departement from commune_seed
union all
select (row_number() over (order by list_pos) - 1 + {len(schemas.COMMUNE_SEEDS)})::bigint,
  code, code_postal, libelle, code_departement
from ft_commune_list"""

DIMENSION_REFRESH_SQL = f"""with {COMMUNE_CTE}
select 'metier' as dimension, code, libelle, null::integer as code_postal, null::varchar as code_departement
  from ft_rome_list
union all select 'secteur', code, libelle, null, null from ft_naf_list
union all select 'secteur', '{schemas.SECTOR_SENTINEL[0]}', '{schemas.SECTOR_SENTINEL[1]}', null, null
union all select 'type_contrat', code, libelle, null, null from ft_contract_list
union all select 'commune', code_commune, libelle, code_postal, code_departement from commune"""

FT_REQUEST_GRID_SQL = """
select r.code as rome_code, c.code as contract_code
from (select distinct code from ft_rome_list where code is not null) r,
     (select distinct code from ft_contract_list where code is not null) c"""


def _top(counts: str, order: str, k: int, cols: str) -> str:
    return f"""select cast(row_number() over (order by {order}) as integer) as rank, {cols}
from ({counts}) g order by {order} limit {k}"""


TOP_SECTORS_SQL = f"with {FT_DAY_CTE} " + _top(
    "select o.code_naf, s.libelle as secteur, count(*) as nombre_offres from offre o "
    "join secteur s on o.code_naf = s.code_naf group by o.code_naf, s.libelle",
    "nombre_offres desc, code_naf, secteur", 5, "code_naf, secteur, nombre_offres")

TOP_JOBS_SQL = f"with {FT_DAY_CTE} " + _top(
    "select o.code_rome, m.libelle as metier, count(*) as nombre_offres from offre o "
    "join metier m on o.code_rome = m.code_rome group by o.code_rome, m.libelle",
    "nombre_offres desc, code_rome, metier", 10, "code_rome, metier, nombre_offres")


def _cities(where: str) -> str:
    return _top(
        "select o.code_commune, c.libelle as ville, count(*) as nombre_offres from offre o "
        f"join commune c on o.code_commune = c.code_commune {where} group by o.code_commune, c.libelle",
        "nombre_offres desc, code_commune", 10, "code_commune, ville, nombre_offres")


_KEYWORD_WHERE = ("(coalesce(contains(lower(o.intitule), 'data engineer'), false) "
                  "or coalesce(contains(lower(o.intitule), 'ingénieur data'), false) "
                  "or coalesce(contains(lower(o.description_), 'data engineer'), false) "
                  "or coalesce(contains(lower(o.description_), 'ingénieur data'), false) "
                  "or coalesce(o.code_rome = 'M1811', false))")

TOP_CITIES_SQL = f"with {FT_DAY_CTE} " + _cities("")
TOP_CITIES_FOR_KEYWORDS_SQL = f"with {FT_DAY_CTE} " + _cities(f"where {_KEYWORD_WHERE}")
TOP_CITIES_FOR_JOB_SQL = f"with {FT_DAY_CTE} " + _cities("where o.code_rome = 'K2204'")

KEYWORD_OFFERS_SQL = f"with {FT_DAY_CTE} select {_OFFRE_COLS} from offre o where {_KEYWORD_WHERE}"

TOP_CITIES_PER_JOB_SQL = f"""with {FT_DAY_CTE}
select code_rome, rank, code_commune, ville, nombre_offres from (
  select o.code_rome, o.code_commune, c.libelle as ville, count(*) as nombre_offres,
    cast(row_number() over (partition by o.code_rome order by count(*) desc, o.code_commune) as integer) as rank
  from offre o join commune c on o.code_commune = c.code_commune
  group by o.code_rome, o.code_commune, c.libelle
) where rank <= 10"""

OFFERS_PER_DEPARTMENT_SQL = f"""with {FT_DAY_CTE}
select c.code_departement, count(*) as nombre_offres
from offre o join commune c on o.code_commune = c.code_commune group by c.code_departement"""

CONTRACT_MIX_PER_SECTOR_SQL = f"""with {FT_DAY_CTE}
select code_naf, code_contrat, count(*) as nombre_offres,
  count(*) / sum(count(*)) over (partition by code_naf) as part
from offre group by code_naf, code_contrat"""

TOP_COMPANIES_SQL = f"with {FT_DAY_CTE} " + _top(
    "select nom_entreprise, count(*) as nombre_offres from offre group by nom_entreprise",
    "nombre_offres desc, nom_entreprise", 10, "nom_entreprise, nombre_offres")

# ------------------------------------------------------------------ AZ

AZ_FLAT_ALL_CTE = f"""
az_parsed as (
  select page_id, run_date, timezone('UTC', fetched_at) as fetched_at,
         json_transform(body, '{_AZ_STRUCT}') as j
  from az_search_pages where status = 200 and json_valid(body)
),
az_exploded as (
  select page_id, run_date, fetched_at,
         unnest(j.results) as o, generate_subscripts(j.results, 1) - 1 as entry_pos
  from az_parsed
),
az_flat_all as (
  select distinct on (page_id, entry_pos)
    run_date, page_id, cast(entry_pos as integer) as entry_pos, fetched_at,
    o.id as offer_id, o.title as title, o.company.display_name as company,
    o.location.display_name as location, o.category.label as category, o.description as description,
    o.created as created, {_num('o.salary_max')} as salary_max, {_num('o.salary_min')} as salary_min,
    o.contract_type as contract_type, {_num('o.longitude')} as longitude, {_num('o.latitude')} as latitude
  from az_exploded
)"""


def place_key_sql(expr: str) -> str:
    """DuckDB form of the place key (see ``offerflow.functions.place_key``)."""
    from offerflow.functions.text import _MULTI_LETTER_FOLDS, _single_letter_folds
    src, dst = _single_letter_folds()
    k = f"lower(split_part({expr}, ',', 1))"
    k = f"replace({k}, 'saint', 'st')"
    k = f"translate({k}, '-''', '  ')"
    k = f"translate({k}, '{src.replace(chr(39), chr(39) * 2)}', '{dst.replace(chr(39), chr(39) * 2)}')"
    for a, b in _MULTI_LETTER_FOLDS.items():
        k = f"replace({k}, '{a}', '{b}')"
    return f"case when {expr} is null then null else {k} end"


_CITY_VALUES = ", ".join(f"('{a}', '{b}')" for a, b in schemas.CITY_POSTCODES)

def _az_day_cte(day: str) -> str:
    """One AZ day from landed pages to the published AZ offer table."""
    return _az_cte(f"run_date = {day}")


def _az_cte(days: str, by: str = "") -> str:
    """The same for all days that meet a condition, with the columns in ``by``."""
    return AZ_FLAT_ALL_CTE + f""",
az_flat as (select * from az_flat_all where {days}),
az_distinct as (
  select distinct {by} title, company, location, category, description, created, salary_max, salary_min,
    contract_type, longitude, latitude from az_flat
),
az_clean as (
  select {by} title as titre, description,
    replace(replace(category, 'Emplois ', ''), 'Unknown', 'Autres') as secteur,
    company as entreprise, location as lieu,
    case when contract_type = 'permanent' then 'CDI' when contract_type = 'contract' then 'CDD'
         when contract_type is null then '{schemas.AZ_NO_CONTRACT}' else contract_type end as type_contrat,
    try_cast(salary_min as float) as salaire_min, try_cast(salary_max as float) as salaire_max,
    case when regexp_matches(substr(created, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
         then cast(try_strptime(substr(created, 1, 10), '%Y-%m-%d') as date) end as date_creation,
    longitude, latitude
  from az_distinct
  where (starts_with(category, 'Emplois') or category = 'Unknown')
    and (contract_type is null or contract_type in ('contract', 'permanent'))
),
gaz_pairs as (
  select * from (select distinct lower(nom_de_la_commune) as commune, cast(code_postal as varchar) as code_postal
                 from postcode_gazetteer)
  union all select * from (values {_CITY_VALUES}) t(commune, code_postal)
),
az_keyed as (select *, {place_key_sql('lieu')} as commune from az_clean),
az_offres as (
  select {by} titre, description, secteur, entreprise, try_cast(code_postal as integer) as code_postal,
    type_contrat, salaire_min, salaire_max, date_creation
  from az_keyed k join gaz_pairs g using (commune)
),
sectors as (
  select cast(row_number() over (order by secteur collate fr, secteur) - 1 as integer) as secteur_id, secteur
  from (select distinct secteur from az_offres)
)"""


AZ_DAY_CTE = _az_day_cte(_AZ_DAY)

AZ_PAGE_FLATTEN_SQL = f"with {AZ_FLAT_ALL_CTE} select * from az_flat_all where run_date = {_AZ_DAY}"

AZ_OFFER_CLEAN_SQL = f"with {AZ_DAY_CTE} select * from az_clean"

AZ_PLACE_KEY_SQL = f"""with {AZ_FLAT_ALL_CTE}
select location, {place_key_sql('location')} as commune
from (select distinct location from az_flat_all where location is not null)"""

GAZETTEER_PREPARE_SQL = f"""
select * from (select distinct lower(nom_de_la_commune) as commune, cast(code_postal as varchar) as code_postal
               from postcode_gazetteer)
union all select * from (values {_CITY_VALUES}) t(commune, code_postal)"""

AZ_OFFER_PUBLISH_SQL = f"with {AZ_DAY_CTE} select * from az_offres"

AZ_UNMATCHED_PLACES_SQL = f"""with {AZ_DAY_CTE}
select commune, count(*) as nombre_offres, min(lieu) as exemple_lieu from az_keyed k
where not exists (select 1 from gaz_pairs g where g.commune = k.commune)
group by commune"""

OFFER_COUNT_SQL = f"with {AZ_DAY_CTE} select count(*) as nombre_offres from az_offres"

SECTOR_LIST_SQL = f"with {AZ_DAY_CTE} select * from sectors"

OFFERS_BY_SECTOR_ID_SQL = f"""with {AZ_DAY_CTE}
select * from az_offres where secteur in (select secteur from sectors where secteur_id = 0)"""

OFFERS_PER_SECTOR_SQL = f"""with {AZ_DAY_CTE}
select cast(row_number() over (order by count(*) desc, secteur) as integer) as rank, secteur,
  count(*) as nombre_offres
from az_offres group by secteur"""

MAX_SALARY_PER_SECTOR_SQL = f"""with {AZ_DAY_CTE}
select cast(row_number() over (order by max(salaire_max) desc nulls first, secteur) as integer) as rank,
  secteur, max(salaire_max) as salaire_max
from az_offres group by secteur"""

SALARY_RANGE_PER_SECTOR_SQL = f"""with {AZ_DAY_CTE}
select secteur, min(salaire_min) as salaire_min_bas, max(salaire_max) as salaire_max_haut,
  avg(case when salaire_min is not null and salaire_max is not null
      then (salaire_min::double + salaire_max::double) / 2 end) as milieu_moyen,
  count(case when salaire_min is not null and salaire_max is not null then 1 end) as avec_salaire
from az_offres group by secteur"""


# ------------------------------------------------------------------ reports

_FT_FACTS_CTE = """
ft_facts as (
  select distinct on (page_id) page_id, run_date, rome_code, contract_code, range_start, status,
    coalesce(status in (200, 206) and json_valid(body), false) as parses,
    case when status in (200, 206) and json_valid(body)
         then coalesce(json_array_length(body, '$.resultats'), 0) else 0 end as n_entries,
    try_cast(string_split(content_range, '/')[-1] as bigint) as total
  from ft_search_pages
)"""

_FT_OUTCOME_SELECT = f"""
select run_date, rome_code, contract_code, count(*) as attempts,
  count(*) filter (status in (200, 206) and parses) as pages_ok,
  coalesce(sum(n_entries) filter (status in (200, 206) and parses), 0)::bigint as entries,
  max(total) filter (status in (200, 206) and parses) as announced_total,
  case when bool_or(status = 500 or (status = 400 and range_start < {schemas.FT_RESULT_CAP})
                    or (status in (200, 206) and not parses)) then 'failed'
       when coalesce(max(total) filter (status in (200, 206) and parses) > {schemas.FT_RESULT_CAP}, false)
            or bool_or(status = 400 and range_start >= {schemas.FT_RESULT_CAP}) then 'capped'
       when not bool_or(status in (200, 206)) then 'empty'
       else 'complete' end as outcome
from ft_facts {{where}} group by run_date, rome_code, contract_code"""

FT_SEARCH_OUTCOME_SQL = f"with {_FT_FACTS_CTE} " + _FT_OUTCOME_SELECT.format(where="")

_AZ_FACTS_CTE = """
az_facts as (
  select distinct on (page_id) page_id, run_date, category_tag, page, status,
    coalesce(status = 200 and json_valid(body), false) as parses,
    case when status = 200 and json_valid(body)
         then coalesce(json_array_length(body, '$.results'), 0) else 0 end as n_entries,
    case when json_valid(body) then trunc(try_cast(json_extract_string(body, '$.count') as double))::bigint
         end as total
  from az_search_pages
)"""

AZ_SEARCH_OUTCOME_SQL = f"""with {_AZ_FACTS_CTE},
per_page as (
  select run_date, category_tag, page, count(*) as attempts, count(*) filter (status <> 200) as failed_attempts,
    count(*) filter (status = 200 and parses and n_entries > 0) as pages_ok,
    count(*) filter (status = 200 and parses and n_entries = 0) as empty_pages,
    coalesce(sum(n_entries) filter (status = 200 and parses), 0) as entries,
    max(total) filter (status = 200 and parses) as announced_total,
    bool_or(status = 200 and parses) as page_ok
  from az_facts group by run_date, category_tag, page
)
select run_date, category_tag, sum(attempts)::bigint as attempts, sum(failed_attempts)::bigint as failed_attempts,
  sum(pages_ok)::bigint as pages_ok, sum(empty_pages)::bigint as empty_pages, sum(entries)::bigint as entries,
  max(announced_total) as announced_total,
  case when bool_and(page_ok) then 'complete' else 'failed' end as outcome
from per_page group by run_date, category_tag"""

FT_REFETCH_PLAN_SQL = f"""with {_FT_FACTS_CTE},
outcomes as ({_FT_OUTCOME_SELECT.format(where="where run_date = " + _FT_DAY)}),
grid as ({FT_REQUEST_GRID_SQL})
select g.rome_code, g.contract_code, case when o.outcome is null then 'missing' else 'failed' end as reason
from grid g left join outcomes o on g.rome_code = o.rome_code and g.contract_code = o.contract_code
where o.outcome is null or o.outcome = 'failed'"""

AZ_REFETCH_PLAN_SQL = f"""with {_AZ_FACTS_CTE},
day as (select * from az_facts where run_date = {_AZ_DAY}),
tags as (select distinct tag as category_tag from az_category_list where tag is not null),
per_page as (select category_tag, page, bool_or(status = 200 and parses) as ok from day group by all)
select p.category_tag, p.page, 'failed' as reason from per_page p
where not p.ok and p.category_tag in (select category_tag from tags)
union all
select t.category_tag, 1, 'missing' from tags t
where t.category_tag not in (select category_tag from day where category_tag is not null)"""

LATE_PAGE_REPORT_SQL = """
with p as (
  select 'ft' as source, * from (select distinct on (page_id) page_id, run_date, fetched_at from ft_search_pages)
  union all
  select 'az', * from (select distinct on (page_id) page_id, run_date, fetched_at from az_search_pages)
),
d as (select source, run_date, date_diff('day', run_date, cast(timezone('UTC', fetched_at) as date)) as delay from p)
select source, run_date, count(*) as pages, count(*) filter (delay > 0) as late_pages,
  coalesce(max(delay) filter (delay > 0), 0)::integer as max_delay_days
from d group by source, run_date"""

DAILY_OFFER_TREND_SQL = f"""with {FT_FLAT_ALL_CTE}, {AZ_FLAT_ALL_CTE},
ids as (
  select distinct 'ft' as source, offer_id, run_date from ft_flat_all where offer_id is not null
  union
  select distinct 'az', offer_id, run_date from az_flat_all where offer_id is not null
),
f as (select *, min(run_date) over (partition by source, offer_id) as first_day from ids)
select source, run_date, count(*) as offers_seen, count(*) filter (run_date = first_day) as new_offers
from f group by source, run_date"""

UNKNOWN_CODE_REPORT_SQL = f"""with {FT_FLAT_ALL_CTE}
select 'rome' as kind, romeCode as code, count(*) as occurrences, count(distinct run_date) as days
from ft_flat_all where romeCode is not null
  and romeCode not in (select code from ft_rome_list where code is not null) group by romeCode
union all
select 'naf', codeNaf, count(*), count(distinct run_date) from ft_flat_all where codeNaf is not null
  and codeNaf not in (select code from ft_naf_list where code is not null) group by codeNaf
union all
select 'contrat', typeContrat, count(*), count(distinct run_date) from ft_flat_all where typeContrat is not null
  and typeContrat not in (select code from ft_contract_list where code is not null) group by typeContrat"""

PAGE_SCHEMA_AUDIT_SQL = """
with p as (
  select page_id, run_date, json_extract(body, '$.resultats[*]') as arr
  from ft_search_pages where status in (200, 206) and json_valid(body)
),
e as (select page_id, run_date, unnest(arr) as o, generate_subscripts(arr, 1) - 1 as entry_pos from p),
k as (
  select distinct on (page_id, entry_pos) run_date,
    list_sort(list_filter(json_keys(o), lambda x: json_type(o, '$."' || x || '"') <> 'NULL')) as keys
  from e
)
select keys, count(*) as entries, min(run_date) as first_day, max(run_date) as last_day from k group by keys"""

_FT_FIELDS = ", ".join(f"'{c}': {c}" for c in schemas.FT_OFFER_COLUMNS)
_AZ_HIST = ["title", "company", "location", "category", "description", "created", "contract_type"]
_AZ_FIELDS = ", ".join(f"'{c}': {c}" for c in _AZ_HIST)
_KEY = "{'d': run_date, 't': fetched_at, 'p': page_id, 'e': entry_pos}"

FT_OFFER_HISTORY_MERGE_SQL = f"""with {FT_FLAT_ALL_CTE},
h as (
  select offer_id, min(run_date) as first_seen, max(run_date) as last_seen,
    count(distinct run_date)::integer as days_seen, arg_max({{{_FT_FIELDS}}}, {_KEY}) as v
  from ft_flat_all where offer_id is not null group by offer_id
)
select offer_id, first_seen, last_seen, days_seen, {", ".join(f"v.{c} as {c}" for c in schemas.FT_OFFER_COLUMNS)}
from h"""

AZ_OFFER_HISTORY_MERGE_SQL = f"""with {AZ_FLAT_ALL_CTE},
h as (
  select offer_id, min(run_date) as first_seen, max(run_date) as last_seen,
    count(distinct run_date)::integer as days_seen, arg_max({{{_AZ_FIELDS}}}, {_KEY}) as v
  from az_flat_all where offer_id is not null group by offer_id
)
select offer_id, first_seen, last_seen, days_seen, {", ".join(f"v.{c} as {c}" for c in _AZ_HIST)}
from h"""

FT_OFFER_VERSIONS_SQL = f"""with {FT_FLAT_ALL_CTE},
f as (
  select offer_id, run_date, fetched_at, page_id, entry_pos, {{{_FT_FIELDS}}} as v
  from ft_flat_all where offer_id is not null
),
g as (
  select *, case when (lag(v) over w) is not distinct from v then 0 else 1 end as new_version
  from f window w as (partition by offer_id order by run_date, fetched_at, page_id, entry_pos)
),
h as (
  select *, sum(new_version) over (partition by offer_id order by run_date, fetched_at, page_id, entry_pos
                                   rows between unbounded preceding and current row) as version
  from g
),
v as (
  select offer_id, version::integer as version, min(run_date) as valid_from, arg_min(v, {_KEY}) as v
  from h group by offer_id, version
)
select offer_id, version, valid_from, lead(valid_from) over (partition by offer_id order by version) as valid_to,
  {", ".join(f"v.{c} as {c}" for c in schemas.FT_OFFER_COLUMNS)}
from v"""

APPROX_TOP_COMMUNES_SQL = f"""with {FT_FLAT_ALL_CTE},
c as (select lieuTravail, count(*) as n from ft_flat_all group by lieuTravail)
select lieuTravail, n::double as entries from c where n >= 0.01 * (select count(*) from ft_flat_all)"""

FT_QUALITY_REPORT_SQL = f"""with {FT_FLAT_ALL_CTE}, {COMMUNE_CTE}, {_ft_chain("ft_flat_all")},
days as (select distinct run_date from ft_search_pages),
b as (
  select run_date, count(*) as entries,
    count(*) filter (entreprise is null or entreprise = '') as no_company,
    count(*) filter (lieuTravail is null or lieuTravail = '') as no_commune,
    count(*) filter (codeNaf is null or codeNaf = '') as no_naf,
    count(*) filter (salaire = 'None None None None') as no_salary_object
  from ft_flat_all group by run_date
),
s as (
  select run_date, count(*) as silver, count(*) filter (len(violations) > 0) as rejected,
    count(*) filter (len(violations) = 0 and code_commune not in (select code_commune from commune)) as unknown_commune,
    count(*) filter (len(violations) = 0 and code_commune in (select code_commune from commune)) as published
  from ft_checked group by run_date
)
select d.run_date, {", ".join(f"coalesce({c}, 0)::bigint as {c}" for c in
    ["entries", "silver", "no_company", "no_commune", "no_naf", "no_salary_object", "rejected",
     "unknown_commune", "published"])}
from days d left join b using (run_date) left join s using (run_date)"""

AZ_QUALITY_REPORT_SQL = f"""with {AZ_FLAT_ALL_CTE},
gaz_pairs as (
  select * from (select distinct lower(nom_de_la_commune) as commune, cast(code_postal as varchar) as code_postal
                 from postcode_gazetteer)
  union all select * from (values {_CITY_VALUES}) t(commune, code_postal)
),
pair_counts as (select commune, count(*) as n_pairs from gaz_pairs group by commune),
days as (select distinct run_date from az_search_pages),
e as (select run_date, count(*) as entries from az_flat_all group by run_date),
d as (
  select distinct run_date, title, company, location, category, description, created, salary_max, salary_min,
    contract_type, longitude, latitude from az_flat_all
),
k as (
  select run_date, coalesce(starts_with(category, 'Emplois') or category = 'Unknown', false) as cat_ok,
    coalesce(starts_with(category, 'Emplois') or category = 'Unknown', false)
      and (contract_type is null or contract_type in ('contract', 'permanent')) as clean_ok,
    try_cast(salary_max as float) as smax, {place_key_sql('location')} as commune
  from d
),
s as (
  select run_date, count(*) as distinct_rows, count(*) filter (cat_ok) as category_ok,
    count(*) filter (clean_ok) as cleaned, count(*) filter (clean_ok and n_pairs is not null) as matched,
    coalesce(sum(n_pairs) filter (clean_ok), 0) as published,
    count(*) filter (clean_ok and smax is null) as no_salary
  from k left join pair_counts using (commune) group by run_date
)
select days.run_date, {", ".join(f"coalesce({c}, 0)::bigint as {c}" for c in
    ["entries", "distinct_rows", "category_ok", "cleaned", "matched", "published", "no_salary"])}
from days left join e using (run_date) left join s using (run_date)"""


# ------------------------------------------------------------------ end-to-end jobs

AZ_DAILY_LOAD_SQL = AZ_OFFER_PUBLISH_SQL

FT_BACKFILL_SQL = f"""with {FT_FLAT_ALL_CTE}, {_ft_chain("ft_flat_all")}
select * from ft_silver"""

AZ_BACKFILL_SQL = f"""with {AZ_FLAT_ALL_CTE}
select run_date, {", ".join(schemas.AZ_OFFER_COLUMNS)} from az_flat_all"""

FT_BRONZE_SCAN_SQL = f"""with {FT_FLAT_ALL_CTE}
select {", ".join(f"nullif({c}, '') as {c}" for c in schemas.FT_OFFER_COLUMNS)}
from ft_flat_all where run_date = {_FT_DAY}"""

AZ_JSON_DUMP_SQL = f"""with {AZ_FLAT_ALL_CTE}
select {", ".join(schemas.AZ_OFFER_COLUMNS)} from az_flat_all where run_date = {_AZ_DAY}"""

_COMMON_DAY = """coalesce(
  (select max(f.run_date) from (select distinct run_date from ft_search_pages where status in (200, 206)) f
   join (select distinct run_date from az_search_pages where status = 200) a on f.run_date = a.run_date),
  (select max(run_date) from ft_search_pages where status in (200, 206)))"""

_KW = _KEYWORD_WHERE


def _snapshot_parts() -> str:
    top = _top
    parts = [
        ("top_sectors", top("select o.code_naf, s.libelle as secteur, count(*) as nombre_offres from offre o "
                            "join secteur s on o.code_naf = s.code_naf group by o.code_naf, s.libelle",
                            "nombre_offres desc, code_naf, secteur", 5, "code_naf, secteur, nombre_offres"),
         "code_naf", "secteur", "nombre_offres"),
        ("top_jobs", top("select o.code_rome, m.libelle as metier, count(*) as nombre_offres from offre o "
                         "join metier m on o.code_rome = m.code_rome group by o.code_rome, m.libelle",
                         "nombre_offres desc, code_rome, metier", 10, "code_rome, metier, nombre_offres"),
         "code_rome", "metier", "nombre_offres"),
        ("top_cities", _cities(""), "code_commune", "ville", "nombre_offres"),
        ("top_cities_for_keywords", _cities(f"where {_KW}"), "code_commune", "ville", "nombre_offres"),
    ]
    out = []
    for name, q, code, label, value in parts:
        out.append(f"select '{name}' as indicator, rank, {code} as code, {label} as label, "
                   f"{value}::double as value from ({q})")
    out.append("select 'offer_count', 1, null, null, count(*)::double from az_offres")
    out.append("select 'sector_list', secteur_id + 1, null, secteur, null from sectors")
    out.append("select 'offers_per_sector', cast(row_number() over (order by count(*) desc, secteur) as integer), "
               "null, secteur, count(*)::double from az_offres group by secteur")
    out.append("select 'max_salary_per_sector', cast(row_number() over (order by max(salaire_max) desc nulls first, "
               "secteur) as integer), null, secteur, max(salaire_max)::double from az_offres group by secteur")
    return "\nunion all\n".join(f"({p})" for p in out)


INDICATOR_SNAPSHOT_SQL = f"""with {_ft_day_cte(_COMMON_DAY)}, {_az_day_cte(_COMMON_DAY)}
select {_COMMON_DAY} as run_date, indicator, cast(rank as integer) as rank, code, label, value
from ({_snapshot_parts()})"""

INDICATOR_RECORDS_SQL = f"""with {_ft_day_cte(_COMMON_DAY)}, {_az_day_cte(_COMMON_DAY)}
select 'top_sectors' as indicator, rank, to_json({{'secteur': secteur, 'Code Naf': code_naf}})::varchar as record
from ({_top("select o.code_naf, s.libelle as secteur, count(*) as nombre_offres from offre o "
            "join secteur s on o.code_naf = s.code_naf group by o.code_naf, s.libelle",
            "nombre_offres desc, code_naf, secteur", 5, "code_naf, secteur, nombre_offres")})
union all
select 'top_jobs', rank, to_json({{'Metier': metier, 'Code Rome': code_rome}})::varchar
from ({_top("select o.code_rome, m.libelle as metier, count(*) as nombre_offres from offre o "
            "join metier m on o.code_rome = m.code_rome group by o.code_rome, m.libelle",
            "nombre_offres desc, code_rome, metier", 10, "code_rome, metier, nombre_offres")})
union all
select 'top_cities', rank, to_json({{'Ville': ville, 'Nombre_Offre': nombre_offres}})::varchar from ({_cities("")})
union all
select 'top_cities_for_job', rank, to_json({{'Ville': ville, 'Nombre_Offre': nombre_offres}})::varchar
from ({_cities("where o.code_rome = 'K2204'")})
union all
select 'offer_count', 1, to_json({{'nombres d''offres': count(*)}})::varchar from az_offres"""


# ------------------------------------------------------------------ streaming

FT_PAGE_STREAM_INGEST_SQL = f"with {FT_FLAT_ALL_CTE} select * from ft_flat_all"

AZ_PAGE_STREAM_INGEST_SQL = f"with {AZ_FLAT_ALL_CTE} select * from az_flat_all"

STREAM_OFFERS_PER_CATEGORY_SQL = f"""with {AZ_FLAT_ALL_CTE}
select run_date, category, count(distinct offer_id) as offers from az_flat_all
where offer_id is not null group by run_date, category"""

STREAM_FIRST_SIGHTINGS_SQL = f"""with {AZ_FLAT_ALL_CTE},
f as (
  select offer_id, arg_min({{'run_date': run_date, 'fetched_at': fetched_at, 'page_id': page_id,
    'entry_pos': entry_pos, 'title': title, 'category': category}}, {{'t': fetched_at, 'p': page_id, 'e': entry_pos}}) as s
  from az_flat_all where offer_id is not null group by offer_id
)
select offer_id, s.run_date as run_date, s.fetched_at as fetched_at, s.page_id as page_id, s.entry_pos as entry_pos,
  s.title as title, s.category as category
from f"""


# ------------------------------------------------------------------ linking (pairwise reachability: test-sized data)

AZ_REPOST_CLUSTERS_SQL = f"""with recursive {AZ_FLAT_ALL_CTE},
nodes as (select distinct offer_id as node from az_flat_all where offer_id is not null),
m as (
  select distinct offer_id as node, 'd' || description as key from az_flat_all
  where offer_id is not null and description is not null
  union
  select distinct offer_id, 't' || to_json([title, company, location]) from az_flat_all
  where offer_id is not null and title is not null and company is not null and location is not null
),
edges as (select distinct a.node as a, b.node as b from m a join m b on a.key = b.key),
reach(node, other) as (
  select node, node from nodes
  union
  select r.node, e.b from reach r join edges e on r.other = e.a
),
comp as (
  select node, arg_min(other, {{'n': try_cast(other as decimal(38, 0)), 't': other}}) as cluster_id,
    count(*) as cluster_size
  from reach group by node
)
select node as offer_id, cluster_id, cluster_size from comp"""


def _norm_sql(expr: str) -> str:
    from offerflow.functions.text import _MULTI_LETTER_FOLDS, _single_letter_folds
    src, dst = _single_letter_folds()
    k = f"lower({expr})"
    k = f"translate({k}, '{src.replace(chr(39), chr(39) * 2)}', '{dst.replace(chr(39), chr(39) * 2)}')"
    for a, b in _MULTI_LETTER_FOLDS.items():
        k = f"replace({k}, '{a}', '{b}')"
    return f"trim(regexp_replace({k}, '[^\\p{{L}}\\p{{N}}]+', ' ', 'g'))"


CROSS_SOURCE_OFFER_MATCH_SQL = f"""with recursive {FT_FLAT_ALL_CTE}, {AZ_FLAT_ALL_CTE},
rows as (
  select 'ft' as source, offer_id, intitule as title, entreprise as company, dateCreation as created
  from ft_flat_all where offer_id is not null
  union all
  select 'az', offer_id, title, company, created from az_flat_all where offer_id is not null
),
nodes as (select distinct source, offer_id, source || ':' || offer_id as node from rows),
m as (
  select distinct source || ':' || offer_id as node,
    {_norm_sql('title')} || chr(1) || {_norm_sql('company')} || chr(1) || substr(created, 1, 10) as key
  from rows
  where {_norm_sql('title')} <> '' and {_norm_sql('company')} <> '' and substr(created, 1, 10) is not null
),
edges as (select distinct a.node as a, b.node as b from m a join m b on a.key = b.key),
reach(node, other) as (
  select node, node from nodes
  union
  select r.node, e.b from reach r join edges e on r.other = e.a
),
comp as (select node, min(other) as group_id from reach group by node),
g as (select n.source, n.offer_id, c.group_id from nodes n join comp c using (node))
select source, offer_id, group_id from g
where group_id in (select group_id from g group by group_id having count(distinct source) = 2)"""

APPROX_DAILY_DISTINCT_OFFERS_SQL = f"""with {FT_FLAT_ALL_CTE}
select run_date, count(distinct offer_id)::double as offers from ft_flat_all
where offer_id is not null group by run_date"""

_SEARCHES = f"""searches as (
  select o.*, (select list(distinct p.status) from ft_search_pages p
               where p.run_date = o.run_date and p.rome_code = o.rome_code and p.contract_code = o.contract_code) as statuses
  from ({FT_SEARCH_OUTCOME_SQL}) o
)"""

FT_OPEN_OFFERS_SQL = f"""with {FT_FLAT_ALL_CTE}, {_SEARCHES},
taken as (
  select rome_code, contract_code, max(run_date) as run_date from searches
  where outcome <> 'failed' and list_has_any(statuses, [200, 204, 206]) group by all
),
h as (
  select f.offer_id, max(f.run_date) as collected_on, arg_max({{{_FT_FIELDS}}}, {_KEY.replace(": ", ": f.")}) as v
  from ft_flat_all f join (select distinct page_id, rome_code, contract_code from ft_search_pages) p using (page_id)
  join taken t on t.rome_code = p.rome_code and t.contract_code = p.contract_code and t.run_date = f.run_date
  where f.offer_id is not null group by f.offer_id
)
select offer_id, collected_on, {", ".join(f"v.{c} as {c}" for c in schemas.FT_OFFER_COLUMNS)} from h"""

FT_VACANCY_DURATION_SQL = f"""with {FT_FLAT_ALL_CTE}, {_SEARCHES},
h as (
  select f.offer_id, min(f.run_date) as first_seen, max(f.run_date) as last_seen,
    arg_max({{'romeCode': romeCode, 'rome_code': rome_code, 'contract_code': contract_code}}, {_KEY.replace(": ", ": f.")}) as v
  from ft_flat_all f join (select distinct page_id, rome_code, contract_code from ft_search_pages) p using (page_id)
  where f.offer_id is not null group by f.offer_id
),
closings as (
  select v.romeCode as romeCode, first_seen, min(s.run_date) as closed
  from h left join searches s on s.rome_code = v.rome_code and s.contract_code = v.contract_code and s.run_date > last_seen
    and (outcome = 'complete' or (outcome = 'empty' and list_contains(statuses, 204)))
  group by offer_id, v.romeCode, first_seen
)
select romeCode, count(closed) as closed_offers, count(*) - count(closed) as open_offers,
  median(closed - first_seen)::double as median_days
from closings group by romeCode"""

JOB_KEY_TERMS_SQL = f"""with offers as (
  select offer_id, romeCode, list_distinct(list_transform(
    regexp_extract_all(concat_ws(' ', intitule, description), '\\p{{L}}+'), lambda x: lower(x))) as words
  from ({FT_OFFER_HISTORY_MERGE_SQL}) where romeCode is not null
),
held as (select romeCode, term, count(*) as offers from (select romeCode, unnest(words) as term from offers) group by all),
scored as (
  select romeCode, term, offers, round(offers / (select count(*) from offers o where o.romeCode = held.romeCode)
    - sum(offers) over (partition by term) / (select count(*) from offers), 9) as score
  from held
)
select romeCode, (row_number() over (partition by romeCode order by score desc, term))::integer as rank, term, offers, score
from scored qualify rank <= 10"""


# ------------------------------------------------------------------ archives, salaries, places

FT_OFFER_ARCHIVE_SQL = f"""with {FT_FLAT_ALL_CTE}, {COMMUNE_CTE}, {_ft_chain("ft_flat_all")}
select run_date, {_CUT}
from ft_checked where len(violations) = 0 and code_commune in (select code_commune from commune)"""

AZ_OFFER_ARCHIVE_SQL = f"with {_az_cte('true', 'run_date,')} select * from az_offres"

COMMUNE_OFFER_TREND_SQL = f"""with {COMMUNE_CTE}
select run_date, code_commune, libelle as ville, count(*) as nombre_offres
from ({FT_OFFER_ARCHIVE_SQL}) join commune using (code_commune) group by all"""

_AMOUNT = r"([0-9]+(?:\.[0-9]+)?)"


def _with_amounts(source: str) -> str:
    """The rows of ``source`` with the amounts that ``salaire`` states."""
    return f"""
stated as (
  select *, regexp_extract(salaire, '^(Mensuel|Annuel|Horaire) de {_AMOUNT} Euros(?: à {_AMOUNT} Euros)?(?: sur {_AMOUNT} mois)?',
    ['p', 'a', 'b', 'm']) as t
  from {source}
),
numbers as (
  select * exclude (t), nullif(t.p, '') as periode, try_cast(t.a as double) as a, coalesce(try_cast(t.b as double), try_cast(t.a as double)) as b,
    case when try_cast(t.m as double) > 0 then try_cast(t.m as double) else 12 end as m
  from stated
),
factors as (
  select *, case periode when 'Mensuel' then 1 when 'Annuel' then 1 / m when 'Horaire' then 1820 / 12 end as in_month,
    case periode when 'Mensuel' then m when 'Annuel' then 1 when 'Horaire' then 1820 end as in_year
  from numbers
),
amounts as (
  select * exclude (a, b, m, in_month, in_year), a * in_month as mensuel_min, b * in_month as mensuel_max,
    a * in_year as annuel_min, b * in_year as annuel_max
  from factors
)"""


FT_SALARY_AMOUNTS_SQL = f"""with {FT_FLAT_ALL_CTE}, {_with_amounts("ft_flat_all")}
select page_id, entry_pos, run_date, offer_id, periode, mensuel_min, mensuel_max, annuel_min, annuel_max from amounts"""

FT_SALARY_PER_JOB_SQL = f"""with {_with_amounts(f"({FT_OFFER_HISTORY_MERGE_SQL})")}
select romeCode, (select arg_min(libelle, list_pos) from ft_rome_list where code = romeCode) as metier, count(*) as offers,
  count(annuel_min) as with_salary, min((annuel_min + annuel_max) / 2) as lowest, median((annuel_min + annuel_max) / 2) as median,
  max((annuel_min + annuel_max) / 2) as highest
from amounts group by romeCode"""

DEPARTMENT_MONTHLY_REPORT_SQL = f"""with {COMMUNE_CTE}, {_with_amounts(f"({FT_OFFER_HISTORY_MERGE_SQL})")},
located as (
  select date_trunc('month', first_seen)::date as month, code_departement, typeContrat, romeCode, (annuel_min + annuel_max) / 2 as salary,
    count(romeCode) over (partition by month, code_departement, romeCode) as of_job
  from amounts join commune on lieuTravail = code_commune
)
select month, code_departement, count(*) as new_offers, count(*) filter (typeContrat = 'CDI') / count(*) as cdi_share,
  median(salary) as median_salary, arg_min(romeCode, {{'n': -of_job, 'code': romeCode}}) filter (romeCode is not null) as top_rome
from located group by month, code_departement"""

AZ_OFFER_ROME_CODES_SQL = f"""with codes as (
  select {_norm_sql('intitule')} as title, romeCode, count(*) as n from ({FT_OFFER_HISTORY_MERGE_SQL}) where romeCode is not null group by all
),
titles as (select title, sum(n) as total, arg_min({{'code': romeCode, 'n': n}}, {{'n': -n, 'code': romeCode}}) as best from codes where title <> '' group by title)
select offer_id, best.code as romeCode, coalesce(total, 0)::bigint as same_title, best.n / total as code_share
from (select offer_id, {_norm_sql('title')} as title from ({AZ_OFFER_HISTORY_MERGE_SQL})) left join titles using (title)"""

COMBINED_OFFERS_SQL = f"""with offers as (
  select 'ft' as source, offer_id, first_seen, last_seen, intitule as titre, entreprise, typeContrat as type_contrat, dateCreation as created
  from ({FT_OFFER_HISTORY_MERGE_SQL})
  union all
  select 'az', offer_id, first_seen, last_seen, title, company,
    case contract_type when 'permanent' then 'CDI' when 'contract' then 'CDD' else contract_type end, created
  from ({AZ_OFFER_HISTORY_MERGE_SQL})
),
jobs as (
  select *, source || ':' || offer_id as own, coalesce(group_id, own) as job_id
  from offers left join ({CROSS_SOURCE_OFFER_MATCH_SQL}) using (source, offer_id)
),
counts as (
  select job_id, count(*) filter (source = 'ft') as ft_offers, count(*) filter (source = 'az') as az_offers,
    min(first_seen) as first_seen, max(last_seen) as last_seen
  from jobs group by job_id
)
select c.*, titre, entreprise, type_contrat, case when regexp_matches(substr(created, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
  then cast(try_strptime(substr(created, 1, 10), '%Y-%m-%d') as date) end as date_creation
from counts c join jobs j on j.own = c.job_id"""

AZ_NEAREST_PLACE_SQL = f"""with {AZ_FLAT_ALL_CTE},
latest as (
  select offer_id, arg_max({{'place': location, 'lat': try_cast(latitude as double), 'lon': try_cast(longitude as double)}}, {_KEY}) as v
  from az_flat_all where offer_id is not null group by offer_id
),
lost as (
  select offer_id, v.lat as lat, v.lon as lon from latest
  where v.lat between -90 and 90 and v.lon between -180 and 180
    and coalesce({place_key_sql('v.place')} not in (select commune from ({GAZETTEER_PREPARE_SQL}) where commune is not null), true)
),
places as (
  select code_commune_insee as code_commune, code_postal, try_cast(split_part(coordonnees_gps, ',', 1) as double) as lat2,
    try_cast(split_part(coordonnees_gps, ',', 2) as double) as lon2
  from postcode_gazetteer where lat2 between -90 and 90 and lon2 between -180 and 180
),
pairs as (
  select offer_id, code_commune, code_postal, 2 * 6371 * asin(sqrt(least(1, sin(radians(lat2 - lat) / 2) ** 2
    + cos(radians(lat)) * cos(radians(lat2)) * sin(radians(lon2 - lon) / 2) ** 2))) as km
  from lost, places
)
select offer_id, code_commune, code_postal, km as distance_km from pairs
qualify row_number() over (partition by offer_id order by km, code_commune, code_postal) = 1"""
