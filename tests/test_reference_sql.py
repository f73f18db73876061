"""Every query with reference SQL returns exactly the rows the SQL returns,
on the regular tables and on the odd copy with nulls and repeated rows."""

from __future__ import annotations

import pytest

from cardsentry.plans import jobs
from cardsentry.plans.oracle import reference_sql
from tests.compare import diff, duck_rows, spark_rows

CASES = sorted(reference_sql())


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder_fixture", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    df = getattr(jobs, name)(spark, folder)
    got = spark_rows(df)
    want = duck_rows(folder, reference_sql()[name], df.columns)
    assert sum(want.values()) > 0, "reference SQL returned no rows"
    assert got == want, diff(got, want)
