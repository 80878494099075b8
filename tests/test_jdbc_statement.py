import duckdb

from caremart.sources.jdbc import upsert_statement


def test_upsert_statement_updates_given_columns_and_keeps_the_rest():
    con = duckdb.connect()
    con.execute("CREATE TABLE dim (id BIGINT PRIMARY KEY, name VARCHAR, loaded_at VARCHAR)")
    con.execute("INSERT INTO dim VALUES (1, 'old', 't0'), (2, 'keep', 't0')")
    con.execute("CREATE TABLE dim_staging (id BIGINT, name VARCHAR, loaded_at VARCHAR)")
    con.execute("INSERT INTO dim_staging VALUES (1, NULL, 't1'), (3, 'new', 't1')")
    con.execute(upsert_statement("dim", "dim_staging", ["id", "name", "loaded_at"], ["id"], ["name"]))
    assert con.execute("SELECT * FROM dim ORDER BY id").fetchall() == [
        (1, None, "t0"), (2, "keep", "t0"), (3, "new", "t1")]


def test_insert_only_statement_leaves_existing_keys():
    con = duckdb.connect()
    con.execute("CREATE TABLE d (id BIGINT PRIMARY KEY, loaded_at VARCHAR)")
    con.execute("INSERT INTO d VALUES (1, 't0')")
    con.execute("CREATE TABLE s AS SELECT * FROM (VALUES (1, 't1'), (2, 't1')) v(id, loaded_at)")
    con.execute(upsert_statement("d", "s", ["id", "loaded_at"], ["id"], []))
    assert con.execute("SELECT * FROM d ORDER BY id").fetchall() == [(1, "t0"), (2, "t1")]
