"""SQL marts over the current tables.

Every ``*.sql`` file of a mart folder is one mart, named by its file stem and
built in name order. A mart sees the current tables as temporary views:

* ``products``, ``orders``, ``order_items``: current state (live rows);
* ``customers``: the Type 2 history (``effective_from``, ``effective_to``,
  ``is_current``).

A mart that needs a view that is not registered fails analysis instead of
producing rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.sources.store import TableStore

BUILTIN_MARTS = Path(__file__).parent / "sql"


def mart_files(folder: str | Path = BUILTIN_MARTS) -> dict[str, Path]:
    """Mart name to SQL file, in name order."""
    return {p.stem: p for p in sorted(Path(folder).glob("*.sql"))}


def mart_sql(name: str, folder: str | Path = BUILTIN_MARTS) -> str:
    text = Path(folder, f"{name}.sql").read_text()
    return text.strip().rstrip(";")


def all_sql(folder: str | Path = BUILTIN_MARTS) -> str:
    """The SQL of all marts of a folder, to see which tables they read."""
    return "\n".join(p.read_text() for p in mart_files(folder).values())


@contextmanager
def table_views(spark: SparkSession, tables: dict[str, DataFrame | None]) -> Iterator[None]:
    """Expose DataFrames as temporary views under their names while a mart's SQL is read.

    Afterwards the views are gone and a caller's own views are back, so a
    mart never reads a table that it was not given.
    """
    own = {t.name: spark.table(t.name) for t in spark.catalog.listTables() if t.isTemporary and t.name in tables}
    try:
        for name, df in tables.items():
            spark.catalog.dropTempView(name)
            if df is not None:
                df.createOrReplaceTempView(name)
        yield
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
        for name, df in own.items():
            df.createOrReplaceTempView(name)


_NO_CODE = re.compile(r"'(?:[^'\\]|\\.)*'|--[^\n]*|/\*.*?\*/", re.DOTALL)


def tables_read(sql_text: str, names: Iterable[str]) -> list[str]:
    """Those of ``names`` that occur in the SQL outside strings and comments, so all tables that it reads."""
    words = set(re.findall(r"\w+", _NO_CODE.sub(" ", sql_text).lower()))
    return [n for n in names if n.lower() in words]


def run_mart(spark: SparkSession, tables: dict[str, DataFrame], sql_text: str) -> DataFrame:
    """The result of one mart's SQL over the given tables."""
    with table_views(spark, tables):
        return spark.sql(sql_text.strip().rstrip(";"))


def materialize_marts(spark: SparkSession, tables: dict[str, DataFrame], store: TableStore,
                      folder: str | Path = BUILTIN_MARTS) -> DataFrame:
    """Build and store every mart of ``folder``; returns ``mart, rows``.

    Each mart is published as a new version of its table in ``store``; its
    row count is observed while writing, in the same pass.
    """
    with table_views(spark, tables):
        marts = {name: spark.sql(path.read_text().strip().rstrip(";")) for name, path in mart_files(folder).items()}

    def one_mart(item) -> tuple[str, int]:
        name, df = item
        obs = Observation(f"mart_{name}")
        store.write(name, df.observe(obs, F.count(F.lit(1)).alias("rows")))
        return name, int(obs.get["rows"])

    # Marts do not read each other: they are built side by side from separate threads.
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(one_mart, marts.items()))
    return spark.createDataFrame(results, "mart string, rows bigint")
