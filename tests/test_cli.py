import pytest

from threadlens.__main__ import find_job
from threadlens.plans import activity, reports


def test_find_job_returns_plan_functions():
    assert find_job("top_commenters") is activity.top_commenters
    assert find_job("yearly_score_quartiles") is reports.yearly_score_quartiles


@pytest.mark.parametrize("name", ["read_table", "_split", "write_top_list", "no_such_job"])
def test_find_job_refuses_helpers_and_unknown_names(name):
    with pytest.raises(SystemExit):
        find_job(name)
