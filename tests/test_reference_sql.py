"""Every job with a reference statement agrees with it when DuckDB runs it over the raw feeds."""

import pytest

from oracle import compare
from starhouse.plans import jobs
from starhouse.sqlref import reference_sql

STATEMENTS = reference_sql()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, feeds, name):
    df = getattr(jobs, name)(spark, feeds)
    assert compare(df, STATEMENTS[name], feeds) == []


# Jobs whose SQL needs the whole chain of layers; the odd copy has NULL keys, repeated rows and repeated ids.
ODD = sorted(n for n in STATEMENTS if not n.startswith(("load_", "stream_")))


@pytest.mark.parametrize("name", ODD)
def test_odd_rows_match_reference_sql(spark, name):
    from conftest import data_dir

    odd = data_dir("odd")
    df = getattr(jobs, name)(spark, odd)
    assert compare(df, STATEMENTS[name], odd) == []
