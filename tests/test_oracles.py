"""Each query against its reference SQL, row for row, on the sf0.01 tables."""

import math

import pytest

from tagflow.plans import (archive, archive_sql, people, people_sql, tables, tables_sql, topics,
                           topics_sql)

CASES = []
for plan_mod, sql_mod in [(archive, archive_sql), (people, people_sql), (tables, tables_sql),
                            (topics, topics_sql)]:
    for const in dir(sql_mod):
        if const.endswith("_SQL"):
            CASES.append((const[:-4].lower(), plan_mod, getattr(sql_mod, const)))


def _rows(df):
    def norm(v):
        if hasattr(v, "tolist"):
            v = v.tolist()
        if isinstance(v, float) and math.isnan(v):
            return None
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        if hasattr(v, "isoformat"):
            return str(v)
        return v
    return sorted((tuple(norm(v) for v in r) for r in df.itertuples(index=False)), key=repr)


@pytest.mark.parametrize("name,plan_mod,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, plan_mod, sql):
    got = getattr(plan_mod, name)(spark, sf_dir).toPandas()
    want = duck.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    a, b = _rows(got), _rows(want[got.columns])
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-12)
            else:
                assert u == v
