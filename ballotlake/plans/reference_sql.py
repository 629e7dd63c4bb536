"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each constant computes the same rows as the job of the same name over the
input tables registered as views under their table names. They are written
independently of the Spark plans, in the plainest form, so the tests can
compare the two.
"""

# Inclusive block range of the next load of each voting deployment.
PENDING_RANGES_SQL = """
WITH d AS (SELECT DISTINCT chain_id, lower(contract_address) AS contract_address, start_block
           FROM deployments WHERE legacy_end_time IS NULL),
s AS (SELECT DISTINCT chain_id, lower(contract_address) AS contract_address, last_scanned_block FROM sync_state),
r AS (
  SELECT d.chain_id, d.contract_address, h.latest_block, greatest(0, h.latest_block - 3) AS to_block,
         s.last_scanned_block, d.start_block
  FROM d JOIN (SELECT DISTINCT chain_id, latest_block FROM heads) h USING (chain_id)
  LEFT JOIN s USING (chain_id, contract_address)
)
SELECT chain_id, contract_address,
  CASE WHEN last_scanned_block IS NOT NULL THEN last_scanned_block + 1
       WHEN start_block IS NOT NULL THEN start_block
       ELSE greatest(0, to_block - 120000) END AS from_block,
  to_block, latest_block,
  (CASE WHEN last_scanned_block IS NOT NULL THEN last_scanned_block + 1
        WHEN start_block IS NOT NULL THEN start_block
        ELSE greatest(0, to_block - 120000) END) > to_block AS is_empty
FROM r
"""

# Classification of the client's single-contract lock.
AUDIT_CONTRACT_CHANGES_SQL = """
SELECT observation_id,
  CASE WHEN enabled = FALSE THEN 'LOCK_OFF'
       WHEN locked IS NULL OR locked = '' THEN 'FIRST_USE'
       WHEN lower(locked) = lower(configured) THEN 'SAME'
       WHEN list_contains(list_transform(previous, lambda x: lower(x)), lower(locked)) THEN 'MIGRATION'
       WHEN allow_override THEN 'OVERRIDE'
       ELSE 'BLOCKED' END AS outcome,
  CASE WHEN enabled = FALSE THEN locked
       WHEN locked IS NULL OR locked = '' THEN configured
       WHEN lower(locked) = lower(configured) THEN locked
       WHEN list_contains(list_transform(previous, lambda x: lower(x)), lower(locked)) THEN configured
       WHEN allow_override THEN configured
       ELSE locked END AS stored_after,
  (enabled IS DISTINCT FROM FALSE AND NOT (locked IS NULL OR locked = '')
   AND lower(locked) <> lower(configured)
   AND NOT list_contains(list_transform(previous, lambda x: lower(x)), lower(locked))
   AND allow_override) AS override_cleared
FROM observations
"""

# Chunks of 12000 blocks covering each non-empty pending range.
LOG_CHUNK_PLAN_SQL = """
WITH r AS (""" + PENDING_RANGES_SQL + """)
SELECT chain_id, contract_address, CAST(k AS INTEGER) AS chunk_index,
       from_block + 12000 * k AS chunk_from, least(from_block + 12000 * (k + 1) - 1, to_block) AS chunk_to
FROM r, range(0, (to_block - from_block) // 12000 + 1) t(k)
WHERE NOT is_empty
"""

# Contracts each factory created, in creation order.
DEPLOYMENT_REGISTRY_SQL = """
WITH c AS (SELECT DISTINCT * FROM creations)
SELECT chain_id, lower(factory_address) AS factory_address,
  CAST(row_number() OVER (PARTITION BY chain_id, lower(factory_address) ORDER BY block_number, tx_index) - 1 AS INTEGER)
    AS contract_index,
  lower(contract_address) AS contract_address, lower(sender) AS owner, minutes,
  block_time + minutes * INTERVAL 1 MINUTE AS deadline
FROM c
"""

ORACLE_SQL = {
    "pending_ranges": PENDING_RANGES_SQL,
    "audit_contract_changes": AUDIT_CONTRACT_CHANGES_SQL,
    "log_chunk_plan": LOG_CHUNK_PLAN_SQL,
    "deployment_registry": DEPLOYMENT_REGISTRY_SQL,
}
