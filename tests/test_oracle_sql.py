import os

import duckdb
import pytest

from gatesift.plans import corpus_queries, log_queries, screening_queries, training_queries

# Each query next to the DuckDB statement that states what it returns.
QUERIES = {
    "coerce_binary_labels": training_queries.COERCE_BINARY_LABELS,
    "training_rows_sql": training_queries.TRAINING_ROWS_SQL,
    "class_balance": training_queries.CLASS_BALANCE,
    "normalize_payloads": corpus_queries.NORMALIZE_PAYLOADS,
    "source_line_validation": corpus_queries.SOURCE_LINE_VALIDATION,
    "traffic_totals": log_queries.TRAFFIC_TOTALS,
    "pending_models": log_queries.PENDING_MODELS,
    "read_model_ledger": log_queries.READ_MODEL_LEDGER,
    "best_model_of_ledger": log_queries.BEST_MODEL_OF_LEDGER,
    "dedupe_redelivered_requests": screening_queries.DEDUPE_REDELIVERED_REQUESTS,
}

def _normalize(spark, root):
    return corpus_queries.normalize_payloads(spark, root)


QUERY_FUNCTIONS = {
    "coerce_binary_labels": training_queries.coerce_binary_labels,
    "training_rows_sql": training_queries.training_rows_sql,
    "class_balance": training_queries.class_balance,
    "normalize_payloads": _normalize,
    "pending_models": log_queries.pending_models,
    "source_line_validation": corpus_queries.source_line_validation,
    "traffic_totals": log_queries.traffic_totals,
    "read_model_ledger": log_queries.read_model_ledger,
    "best_model_of_ledger": log_queries.best_model_of_ledger,
    "dedupe_redelivered_requests": screening_queries.dedupe_redelivered_requests,
}


def _rows(df, cols):
    out = []
    for row in df[cols].itertuples(index=False):
        out.append(tuple(None if v is None or (isinstance(v, float) and v != v) else
                         round(v, 9) if isinstance(v, float) else v for v in row))
    return sorted(out, key=repr)


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, folder):
    root = os.path.join(data_root, folder)
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{root}/{f}'")
    expected = con.execute(QUERIES[name]).df()
    got = QUERY_FUNCTIONS[name](spark, root).toPandas()
    cols = list(expected.columns)
    for c in cols:
        if str(expected[c].dtype).startswith("datetime64"):
            expected[c] = expected[c].dt.tz_localize(None) if expected[c].dt.tz is not None else expected[c]
            got[c] = got[c].astype(expected[c].dtype)
    assert _rows(got, cols) == _rows(expected, cols)
