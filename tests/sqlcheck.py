"""Compare a Spark result with a DuckDB statement of the same result."""

import duckdb

TABLES = ("visit_actions", "visit_log_lines", "ad_click_log", "text_lines")


def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql):
    got, expected = rows_of(df), sql_rows(con, sql)
    assert len(got) == len(expected)
    assert got == expected
