"""ballotlake: load, audit and tally blockchain election event logs with Spark.

The package turns the logs and calls of voting contracts into warehouse tables
and reports, for many contracts and rounds at once:

* ``sources``   -- declared-schema readers, log decoding, block ranges, snapshots,
  candidate images and exports.
* ``functions`` -- column expressions shared by the jobs (ABI words, addresses,
  URLs, durations, payloads, countdowns).
* ``operators`` -- DataFrame-to-DataFrame jobs: round attribution, round
  folding, tallies and winners, call audits, lookups, quality checks and the
  warehouse merges.
* ``plans``     -- end-to-end jobs that read the input tables from a folder and
  return a result DataFrame.
* ``streaming`` -- Structured Streaming versions of the loads and tallies.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
