"""The fact's edge semantics on a small made-up fixture, with expected answers
worked out by hand (all codes, places and values are invented for the test)."""

from __future__ import annotations

import pytest

from immunolake.operators import fact, serving
from immunolake.operators.staging import stage_observations
from immunolake.schemas import BRONZE_SCHEMA

DTP = "DTP-related Diseases"
DPT3 = "DPT3 Vaccination"
POLIO3 = "POLIO3 Vaccination"

INDICATORS = [("D41", "Diphtheria", "Disease"), ("D43", "Pertussis", "Disease"),
              ("D46", "Tetanus", "Disease"), ("D49", "Polio", "Disease"),
              ("V100", DPT3, "Vaccine"), ("V544", POLIO3, "Vaccine"),
              ("O1", "Live births", "Other")]
PAIRINGS = [("D41", "V100", DTP), ("D43", "V100", DTP), ("D46", "V100", DTP),
            ("D49", "V544", None)]
COUNTRIES = [("Afghanistan", "AFG"), ("Åland Islands", "ALA"), ("Brazil", "BRA"),
             ("Côte d'Ivoire", "CIV"), ("Korea, Republic of", "KOR"), ("Namibia", "NAM")]

# Id, code, place, year, breakdown, value
OBSERVATIONS = [
    (1, "D41", "AFG", 2020, None, 10.0),      # three diseases sum into one group
    (2, "D43", "AFG", 2020, None, 1200.0),    # thousands separator
    (3, "D46", "AFG", 2020, None, 30.75),     # peak is truncated
    (4, "V100", "AFG", 2020, None, 70.0),
    (5, "D49", "AFG", 2020, None, 5.0),       # polio pairs with its own vaccine only
    (6, "V544", "AFG", 2020, None, 75.0),
    (7, "D41", "AFG", 2021, None, None),      # sum skips NULL
    (8, "D43", "AFG", 2021, None, 7.0),
    (9, "V100", "AFG", 2021, None, 90.5),     # mean coverage 80.25, a rounding tie
    (10, "D49", "AFG", 2021, None, 4.0),      # no coverage row: dropped
    (11, "D41", "BRA", 2020, None, 8.0),
    (12, "V100", "BRA", 2020, "A", 80.0),     # equal coverage rows double the cases
    (13, "V100", "BRA", 2020, "B", 80.0),
    (14, "D41", "CIV", 2020, None, 9.0),
    (15, "V100", "CIV", 2020, "A", 60.0),     # unequal coverage rows: two fact rows
    (16, "V100", "CIV", 2020, "B", 65.0),
    (17, "D49", "NAM", 2020, None, None),     # all-NULL total
    (18, "V544", "NAM", 2020, None, 88.0),
    (19, "D49", "ALA", 2019, None, 0.0),      # zero is kept
    (20, "V544", "ALA", 2019, None, None),    # NULL coverage is kept
    (21, "D41", "GLOBAL", 2020, None, 999.0),  # not a country: dropped
    (22, "V100", "GLOBAL", 2020, None, 83.0),
    (23, "UNMAPPED", "AFG", 2020, None, 1.0),  # unknown indicator: dropped
    (24, "V100", "KOR", 2022, None, 98.0),    # no cases: dropped
    (25, "D41", "KOR", None, None, 3.0),      # NULL years do not match
    (26, "V100", "KOR", None, None, 97.0),
    (27, "O1", "AFG", 2020, None, 500.0),     # other category: dropped
]

EXPECTED_FACT = {
    ("AFG", "Afghanistan", 2020, DTP, DPT3, 70.0, 1240.75),
    ("AFG", "Afghanistan", 2020, "Polio", POLIO3, 75.0, 5.0),
    ("AFG", "Afghanistan", 2021, DTP, DPT3, 90.5, 7.0),
    ("ALA", "Åland Islands", 2019, "Polio", POLIO3, None, 0.0),
    ("BRA", "Brazil", 2020, DTP, DPT3, 80.0, 16.0),
    ("CIV", "Côte d'Ivoire", 2020, DTP, DPT3, 60.0, 9.0),
    ("CIV", "Côte d'Ivoire", 2020, DTP, DPT3, 65.0, 9.0),
    ("NAM", "Namibia", 2020, "Polio", POLIO3, 88.0, None),
}


@pytest.fixture(scope="module")
def dims(spark):
    indicators = spark.createDataFrame(INDICATORS, "indicator_code string, indicator_name string, "
                                                   "category string")
    pairings = spark.createDataFrame(PAIRINGS, "disease_code string, vax_code string, "
                                               "group_label string")
    countries = spark.createDataFrame(COUNTRIES, "name string, alpha_3 string")
    return indicators, countries, pairings


def bronze(spark, rows):
    names = BRONZE_SCHEMA.fieldNames()
    full = []
    for rid, code, place, year, dim1, value in rows:
        rec = dict.fromkeys(names)
        rec.update(Id=rid, IndicatorCode=code, SpatialDim=place, TimeDim=year, Dim1=dim1,
                   NumericValue=value, indicator_code=code)
        full.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(full, BRONZE_SCHEMA)


@pytest.fixture(scope="module")
def fixture_fact(spark, dims):
    return fact.coverage_vs_cases(stage_observations(bronze(spark, OBSERVATIONS)), *dims).cache()


def test_fact_rows(fixture_fact):
    assert {tuple(r) for r in fixture_fact.collect()} == EXPECTED_FACT


def test_fact_is_independent_of_input_order(spark, dims):
    shuffled = list(reversed(OBSERVATIONS))
    got = fact.coverage_vs_cases(stage_observations(bronze(spark, shuffled)), *dims)
    assert {tuple(r) for r in got.collect()} == EXPECTED_FACT


def test_unknown_codes_change_nothing(spark, dims):
    extra = OBSERVATIONS + [(100, "ZZZ", "AFG", 2020, None, 1e6), (101, "ZZZ", "BRA", 2020, "A", 5.0)]
    got = fact.coverage_vs_cases(stage_observations(bronze(spark, extra)), *dims)
    assert {tuple(r) for r in got.collect()} == EXPECTED_FACT


def test_rule_join_equals_left_join_then_filter(spark, dims):
    """Pairing through the rule table equals pairing every case row with every
    coverage row of its country and year and keeping the rule's pairs."""
    indicators, countries, pairings = dims
    obs = stage_observations(bronze(spark, OBSERVATIONS))
    cases = fact.case_rows(obs, indicators, countries)
    cover = fact.coverage_rows(obs, indicators)
    joined = cases.join(cover, ["country_code", "year"], "left").join(
        pairings, ["disease_code", "vax_code"])
    labels = {c: n for c, n, _ in INDICATORS}
    totals = {}
    for r in joined.collect():
        key = (r.country_code, r.country_name, r.year, r.group_label or labels[r.disease_code],
               r.vax_name, r.vax_coverage)
        if key not in totals:
            totals[key] = None
        if r.reported_cases is not None:
            totals[key] = (totals[key] or 0.0) + r.reported_cases
    assert {k + (v,) for k, v in totals.items()} == EXPECTED_FACT


def test_serving_answers(spark, fixture_fact):
    assert [r.disease_name for r in serving.disease_list(fixture_fact).orderBy("pos").collect()] \
        == [DTP, "Polio"]
    assert [r.country_name for r in serving.country_list(fixture_fact).orderBy("pos").collect()] \
        == ["Afghanistan", "Brazil", "Côte d'Ivoire", "Namibia", "Åland Islands"]
    assert serving.default_country(fixture_fact).first().country_name == "Afghanistan"
    without_afg = fixture_fact.where("country_code <> 'AFG'")
    assert serving.default_country(without_afg).first().country_name == "Brazil"
    assert tuple(serving.year_bounds(fixture_fact).first()) == (2019, 2021)
    vax = {r.disease_name: r.vax_name for r in serving.vaccine_for_disease(fixture_fact).collect()}
    assert vax == {DTP: DPT3, "Polio": POLIO3}


def test_summary_labels(fixture_fact):
    got = {(r.country_name, r.disease_name): (r.peak_cases, r.peak_label, r.avg_label)
           for r in serving.country_summaries(fixture_fact).collect()}
    assert got[("Afghanistan", DTP)] == (1240, "1,240 Peak", "80.2%")
    assert got[("Namibia", "Polio")] == (None, None, "88.0%")
    assert got[("Åland Islands", "Polio")] == (0, "0 Peak", None)


def test_summaries_skip_nan(spark):
    rows = [("X", "C", 2000, "G", "V", 10.0, 5.0), ("X", "C", 2001, "G", "V", float("nan"),
                                                    float("nan")),
            ("X", "C", 2002, "G", "V", 20.0, 7.0)]
    f = spark.createDataFrame(rows, "country_code string, country_name string, year bigint, "
                                    "disease_name string, vax_name string, vax_coverage double, "
                                    "reported_cases double")
    r = serving.country_summaries(f).first()
    assert (r.peak_cases, r.avg_coverage) == (7, 15.0)


def test_percent_label_rounds_like_format_spec(spark):
    values = [i / 400 for i in range(0, 40001, 7)] + [80.25, 0.05, 0.15, 99.95, 12.345]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    from immunolake.functions.labels import percent_label
    from pyspark.sql import functions as F
    got = [r[0] for r in df.select(percent_label(F.col("v"))).collect()]
    assert got == [f"{v:.1f}%" for v in values]


def test_timeline_rows_are_ordered_within_request(spark, tables_dir):
    from immunolake import jobs
    rows = jobs.request_timelines(spark, tables_dir).collect()
    seen = {}
    for r in rows:
        key = (r.request_id, r.role)
        assert seen.get(key, -1) <= r.year
        seen[key] = r.year
