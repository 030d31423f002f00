"""Why a site is not on the report of converted buildings."""

from __future__ import annotations

from lotshift import jobs
from tests.conftest import data_dir


def test_listed_sites_are_those_of_the_report(spark):
    folder = data_dir("sf0.001")
    outcomes = {r.site_key: r.outcome for r in jobs.candidate_outcomes(spark, folder).collect()}
    profile = {r.site_key: r for r in jobs.site_profile(spark, folder).where("has_both").collect()}
    assert outcomes.keys() == profile.keys()
    assert {s for s, o in outcomes.items() if o == "listed"} == {r.site_key for r in jobs.converted_buildings_report(spark, folder).collect()}
    assert all((outcomes[s] == "order") == (not r.converted) for s, r in profile.items())
    assert all(profile[s].ever_vacant for s, o in outcomes.items() if o == "vacant")
