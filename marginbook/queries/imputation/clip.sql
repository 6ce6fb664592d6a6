-- uses: guarded_ratio
SELECT *, least(greatest(cost_ratio, 0.6), 0.95) AS plausible_ratio FROM guarded_ratio
