"""Test that partitioning-dependent jobs stay correct when stages are recomputed."""

import pytest

from lapledger.plans.networks.teams import teammate_groups
from lapledger.plans.stores.exports import pit_stops_sorted_export
from lapledger.plans.views.standings import standings_numbered
from tests.support import assert_job_matches_sql, losing_shuffle_output


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize(
    "job", [pit_stops_sorted_export, standings_numbered, teammate_groups]
)
def test_result_is_correct_after_shuffle_output_loss(spark, sample_source, job):
    with losing_shuffle_output(spark, every_seconds=0.6):
        assert_job_matches_sql(spark, job, sample_source)
