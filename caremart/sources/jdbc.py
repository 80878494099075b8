"""Publishing warehouse tables to an external relational database.

Rows go to a staging table through Spark's JDBC writer (parallel, batched
inserts); one set-based upsert statement then moves them into the target in
a single transaction, so each table commits on its own and a failed publish
leaves the target as it was. The statement is run by a callable the caller
supplies (a connection of the database's own client library), because Spark
itself only reads and writes tables over JDBC.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame


def upsert_statement(table: str, staging: str, columns: Sequence[str], keys: Sequence[str],
                     update_columns: Sequence[str] | None = None) -> str:
    """INSERT ... ON CONFLICT upsert from ``staging`` into ``table``.

    Incoming values replace the stored ones for ``update_columns`` (default:
    every non-key column); with none to update, existing keys are left alone.
    """
    cols = ", ".join(columns)
    updates = [c for c in (update_columns if update_columns is not None else columns) if c not in keys]
    conflict = f"ON CONFLICT ({', '.join(keys)}) "
    if updates:
        conflict += "DO UPDATE SET " + ", ".join(f"{c} = EXCLUDED.{c}" for c in updates)
    else:
        conflict += "DO NOTHING"
    return f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} {conflict}"


def publish_to_database(df: DataFrame, url: str, table: str, keys: Sequence[str],
                        execute: Callable[[str], None], properties: Mapping[str, str] | None = None,
                        update_columns: Sequence[str] | None = None, staging_table: str | None = None,
                        batch_size: int = 500) -> int:
    """Upsert ``df`` into ``table`` of the database at ``url``; returns rows submitted.

    ``execute`` must run one statement inside one transaction.
    """
    staging = staging_table or f"{table}_staging"
    props = dict(properties or {})
    (df.write.mode("overwrite").option("batchsize", str(batch_size)).option("truncate", "true")
       .jdbc(url, staging, properties=props))
    execute(upsert_statement(table, staging, df.columns, keys, update_columns))
    return df.count()
