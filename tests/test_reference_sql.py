"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

import duckdb
import pytest

from ballotlake.plans import lookup_jobs, reference_sql, warehouse_jobs

JOBS = {
    "pending_ranges": warehouse_jobs.run_pending_ranges,
    "log_chunk_plan": warehouse_jobs.run_log_chunk_plan,
    "audit_contract_changes": lookup_jobs.run_audit_contract_changes,
    "deployment_registry": lookup_jobs.run_deployment_registry,
}
TABLES = ["deployments", "heads", "sync_state", "observations", "creations"]


def _norm(rows):
    return sorted(tuple(str(v) for v in r) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    root = f"{data_dir}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    expected = con.execute(reference_sql.ORACLE_SQL[name]).fetchall()
    df = JOBS[name](spark, root)
    got = [tuple(r) for r in df.collect()]
    exp = [tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) else v
                 for v in r) for r in expected]
    assert _norm(got) == _norm(exp)
