"""Care gaps and link audit: against SQL on whole tables, and on a case worked by hand."""

import pytest

from careweave.plans import review
from tests.conftest import duck_for
from tests.helpers import same_rows

JOBS = [(review.find_care_gaps, review.FIND_CARE_GAPS_SQL), (review.audit_careplan_links, review.AUDIT_CAREPLAN_LINKS_SQL)]


@pytest.mark.parametrize("job, sql", JOBS)
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_review_matches_sql(spark, request, tables, job, sql):
    path = request.getfixturevalue(tables)
    ok, got, expected = same_rows(job(spark, path), duck_for(path), sql)
    assert ok, list(set(got) ^ set(expected))[:4]
    assert got


def test_links_by_text_and_code(spark):
    records = spark.createDataFrame([("p1", "asthma"), ("p2", "asthma"), ("p3", "")], "PATIENT string, PATHOLOGY string")
    plans = [("p1", 7, "Diet", "Asthma"), ("p1", None, "Inhaler", "asthma"), ("p2 ", 7, "Diet", None), ("p2", 7, "diet", None)]
    plans = spark.createDataFrame(plans, "PATIENT string, REASONCODE long, DESCRIPTION string, REASONDESCRIPTION string")
    conditions = spark.createDataFrame([("p1", 7, "ASTHMA"), ("p2", 7, "asthma "), ("p2", None, "asthma")], "PATIENT string, CODE long, DESCRIPTION string")
    assert [tuple(r) for r in review.compare_links(records, plans, conditions).collect()] == [("asthma", 2, 1, 1, 1, 1)]
