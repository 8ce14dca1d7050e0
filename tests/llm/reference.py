"""Runs the reference SQL of a corpus job over Parquet tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pandas as pd

SQL_DIR = Path(__file__).resolve().parents[2] / "shortsight" / "llm"


def reference(name: str, folder: str, *tables: str) -> pd.DataFrame:
    con = duckdb.connect()
    for table in tables:
        path = Path(folder) / f"{table}.parquet"
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}{'/*.parquet' if path.is_dir() else ''}')")
    return con.execute((SQL_DIR / f"{name}.sql").read_text()).df()
