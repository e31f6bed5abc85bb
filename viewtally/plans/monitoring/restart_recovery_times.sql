-- uses: finite_samples
WITH restarts AS (SELECT * FROM finite_samples WHERE metric = 'uptime_ms' AND reading < previous),
flows AS (SELECT * FROM finite_samples WHERE metric = 'records_in_per_second' AND reading > 0)
SELECT restarts.deployment, restarts.node, restarts.scraped_at AS restarted_at, restarts.previous AS uptime_before_ms,
       flows.scraped_at AS recovered_at, (epoch_us(recovered_at) - epoch_us(restarted_at)) // 1000 AS recovery_ms,
       recovery_ms <= 60000 AS objective_met
FROM restarts ASOF LEFT JOIN flows ON restarts.deployment = flows.deployment AND restarts.scraped_at < flows.scraped_at
