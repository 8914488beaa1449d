"""Plan checks: fact-table jobs run no Python (only page parsing may) and never
gather a fact table into one partition (no global window or sort)."""

from __future__ import annotations

import pytest

from paddock.plans import cards, features, results

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
JOBS = {
    "recent_form": features.recent_form,
    "pace_profile": features.pace_profile,
    "entity_form": features.entity_form,
    "draw_bias": features.draw_bias,
    "h2h_vs_field": features.h2h_vs_field,
    "prior_run_summary": features.prior_run_summary,
    "recent_modes": features.recent_modes,
    "top3_feature_table": features.top3_feature_table,
    "card_feature_table": features.card_feature_table,
    "jockey_season_stats": results.jockey_season_stats,
    "trainer_season_stats": results.trainer_season_stats,
    "horse_career_summary": results.horse_career_summary,
    "favourite_performance": results.favourite_performance,
    "field_sizes": results.field_sizes,
    "podium_probabilities": cards.podium_probabilities,
    "shrink_to_base_rate": cards.shrink_to_base_rate,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_single_partition(spark, sf001, name):
    plan = _plan(JOBS[name](spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert "SinglePartition" not in plan


def test_page_parsing_is_the_only_python(spark, sf001):
    plan = _plan(cards.extract_result_rows(spark, sf001))
    assert "MapInPandas" in plan and "SinglePartition" not in plan


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = _plan(features.draw_bias(spark, sf001))
    assert "PushedFilters: [IsNotNull(race_date), GreaterThanOrEqual(race_date" in plan
    assert "ReadSchema: struct<id:bigint,race_date:date,course:string,race_no:int,pla:string,draw_no:string," in plan
