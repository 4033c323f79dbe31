"""Order-insensitive comparison of a Spark result with rows from DuckDB or a literal list."""

from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", Decimal(v))
    return ("v", v)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def same_rows(actual, expected):
    a = Counter(tuple(_norm(v) for v in r) for r in actual)
    e = Counter(tuple(_norm(v) for v in r) for r in expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert not missing and not extra, f"missing {missing}\nextra {extra}\n({len(actual)} vs {len(expected)} rows)"


def assert_matches_sql(df, con, sql, columns=None):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = cur.fetchall()
    if columns is not None:
        assert df.columns == columns, df.columns
    assert df.columns == names, f"{df.columns} != {names}"
    same_rows(rows_of(df), expected)
