SELECT snapshot_id,
       coalesce(format('¥{:,.2f}', profit), 'n/a') AS profit,
       coalesce(format('{:.2f}%', profit_margin), 'n/a') AS profit_margin,
       coalesce(if(total_hours < 0, '-', '') || format('{:,}', round_even(abs(total_hours), 0)::BIGINT), 'n/a')
           AS total_hours
FROM project_snapshots
