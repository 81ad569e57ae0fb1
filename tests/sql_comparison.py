"""Compares a query's rows with those of reference SQL."""


def duck_rows(root: str, sql: str, tables: list[str]):
    """Run reference SQL in DuckDB over the parquet tables of ``root``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def normalize_frame(pdf, keys):
    import pandas as pd

    out = pdf.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c], utc=True).dt.tz_convert(None).astype("datetime64[us]").astype("int64")
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, str) else v)
    return out.sort_values(keys).reset_index(drop=True)


def _missing(v) -> bool:
    import pandas as pd

    if v is None or v is pd.NA:
        return True
    return isinstance(v, float) and v != v


def assert_same(spark_df, duck_pdf, keys, float_tol=1e-9):
    import numpy as np
    import pandas as pd

    a = normalize_frame(spark_df.toPandas(), keys)
    b = normalize_frame(duck_pdf[list(spark_df.columns)], keys)
    assert len(a) == len(b), (len(a), len(b))
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            np.testing.assert_allclose(x.astype(float), y.astype(float), rtol=float_tol, atol=float_tol, equal_nan=True)
        else:
            xs = [None if _missing(v) else v for v in x]
            ys = [None if _missing(v) else v for v in y]
            xs = [int(v) if isinstance(v, (np.integer,)) else v for v in xs]
            ys = [int(v) if isinstance(v, (np.integer,)) else v for v in ys]
            assert xs == ys, f"column {c} differs"
