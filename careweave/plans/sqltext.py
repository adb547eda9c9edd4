"""SQL text (DuckDB dialect) that restates the preparation rules independently.

Used by the tests as an oracle: the same cleaning, parsing, grouping and
linking written as plain SQL over the raw tables.
"""

from __future__ import annotations

from careweave.functions.parse import LIST_ITEM_PATTERN, LIST_LITERAL_PATTERN, NUMBER_PATTERN, INTEGER_PATTERN
from careweave.functions.text import MISSING_SPELLINGS, ROUTINE_KEYWORDS

_SPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
STRIP_PATTERN = rf"^{_SPACE}+|{_SPACE}+\z"


def lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def nullsp(e: str) -> str:
    spellings = ", ".join(lit(s) for s in MISSING_SPELLINGS)
    return f"(CASE WHEN {e} IN ({spellings}) THEN NULL ELSE {e} END)"


def strip(e: str) -> str:
    return f"regexp_replace({e}, {lit(STRIP_PATTERN)}, '', 'g')"


def clean_id(e: str) -> str:
    return f"coalesce({strip(nullsp(e))}, 'nan')"


def clean_text(e: str, missing: str) -> str:
    low = f"lower({strip(nullsp(e))})"
    return f"(CASE WHEN {low} IS NULL OR {low} = 'nan' THEN {lit(missing)} ELSE {low} END)"


def to_number(e: str) -> str:
    s = strip(e)
    return f"(CASE WHEN regexp_full_match({s}, {lit(NUMBER_PATTERN[1:-1])}) THEN TRY_CAST({s} AS DOUBLE) END)"


def parse(e: str) -> str:
    s = strip(e)
    item = (
        "list_transform(regexp_extract_all(s, " + lit(LIST_ITEM_PATTERN) + ", 1), lambda x: "
        "CASE WHEN left(x, 1) IN ('''', '\"') THEN substring(x, 2, length(x) - 2) "
        "WHEN x IN ('None', 'True', 'False') THEN x "
        f"WHEN regexp_full_match(x, {lit(INTEGER_PATTERN[1:-1])}) THEN CAST(TRY_CAST(x AS BIGINT) AS VARCHAR) "
        "ELSE CAST(TRY_CAST(x AS DOUBLE) AS VARCHAR) END)"
    )
    split = "(CASE WHEN contains(s, ';') THEN string_split(s, ';') ELSE string_split(s, ',') END)"
    raw = f"(CASE WHEN regexp_full_match(s, {lit(LIST_LITERAL_PATTERN[1:-1])}) THEN {item} ELSE {split} END)"
    cleaned = f"list_filter(list_transform({raw}, lambda t: lower({strip('t')})), lambda t: t <> '')"
    body = f"(CASE WHEN s IS NULL OR s = '' OR lower(s) = 'nan' THEN []::VARCHAR[] ELSE {cleaned} END)"
    # bind the stripped cell once through a lambda over a one-element list
    return f"(list_transform([{s}], lambda s: {body})[1])"


def routine(e: str) -> str:
    return "(" + " OR ".join(f"contains({e}, {lit(k)})" for k in ROUTINE_KEYWORDS) + ")"


# Cleaned rows, records, links and complete records as a chain of CTEs.
PREPARATION_CTES = f"""
WITH pat AS (
  SELECT DISTINCT {clean_id('Id')} AS PATIENT FROM patients
),
srows AS (
  SELECT row_id,
         {clean_id('PATIENT')} AS PATIENT,
         {clean_text('PATHOLOGY', '')} AS PATHOLOGY,
         {nullsp('GENDER')} AS GENDER, {nullsp('RACE')} AS RACE, {nullsp('ETHNICITY')} AS ETHNICITY,
         {nullsp('AGE_BEGIN')} AS AGE_BEGIN, {nullsp('AGE_END')} AS AGE_END,
         {to_number(nullsp('NUM_SYMPTOMS'))} AS NUM_SYMPTOMS,
         {parse(nullsp('SYMPTOMS'))} AS tokens
  FROM symptoms
),
kept AS (SELECT * FROM srows WHERE PATIENT IN (SELECT PATIENT FROM pat)),
rec AS (
  SELECT PATIENT, PATHOLOGY,
         arg_min(GENDER, row_id) FILTER (WHERE GENDER IS NOT NULL) AS GENDER,
         arg_min(RACE, row_id) FILTER (WHERE RACE IS NOT NULL) AS RACE,
         arg_min(ETHNICITY, row_id) FILTER (WHERE ETHNICITY IS NOT NULL) AS ETHNICITY,
         coalesce({to_number('arg_min(AGE_BEGIN, row_id) FILTER (WHERE AGE_BEGIN IS NOT NULL)')}, 0.0) AS AGE_BEGIN,
         coalesce({to_number('arg_min(AGE_END, row_id) FILTER (WHERE AGE_END IS NOT NULL)')}, 0.0) AS AGE_END,
         coalesce(max(NUM_SYMPTOMS), 0.0) AS NUM_SYMPTOMS,
         list_sort(list_distinct(flatten(list(tokens)))) AS SYMPTOM_LIST
  FROM kept GROUP BY PATIENT, PATHOLOGY
),
prows AS (
  SELECT {clean_id('PATIENT')} AS PATIENT,
         {clean_text('DESCRIPTION', 'nan')} AS DESCRIPTION,
         {clean_text('REASONDESCRIPTION', '')} AS REASON
  FROM careplans
),
pkept AS (SELECT * FROM prows WHERE PATIENT IN (SELECT PATIENT FROM pat)),
exact AS (
  SELECT r.PATIENT, r.PATHOLOGY, list_sort(list_distinct(list(p.DESCRIPTION))) AS plans
  FROM rec r JOIN pkept p ON p.PATIENT = r.PATIENT AND p.REASON <> '' AND p.REASON = r.PATHOLOGY
  GROUP BY r.PATIENT, r.PATHOLOGY
),
allp AS (SELECT PATIENT, list_sort(list_distinct(list(DESCRIPTION))) AS plans FROM pkept GROUP BY PATIENT),
linked AS (
  SELECT r.*,
         CASE WHEN e.plans IS NOT NULL THEN e.plans
              WHEN r.PATHOLOGY <> '' AND {routine('r.PATHOLOGY')} THEN coalesce(a.plans, []::VARCHAR[])
              ELSE []::VARCHAR[] END AS CAREPLAN_LIST,
         CASE WHEN e.plans IS NOT NULL THEN 'exact'
              WHEN r.PATHOLOGY <> '' AND {routine('r.PATHOLOGY')} AND a.plans IS NOT NULL THEN 'routine'
              ELSE 'none' END AS linked_by
  FROM rec r LEFT JOIN exact e ON e.PATIENT = r.PATIENT AND e.PATHOLOGY = r.PATHOLOGY
             LEFT JOIN allp a ON a.PATIENT = r.PATIENT
),
complete AS (
  SELECT PATIENT, PATHOLOGY, GENDER, RACE, ETHNICITY, AGE_BEGIN, AGE_END, NUM_SYMPTOMS,
         SYMPTOM_LIST, CAREPLAN_LIST,
         CAST(len(CAREPLAN_LIST) AS INTEGER) AS NUM_CAREPLANS,
         CAST(len(SYMPTOM_LIST) AS INTEGER) AS NUM_SYMPTOMS_COMPUTED
  FROM linked WHERE len(SYMPTOM_LIST) > 0 AND len(CAREPLAN_LIST) > 0
)"""
