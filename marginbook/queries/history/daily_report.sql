-- uses: snapshot_period_scan, period_summary, loss_alert, low_efficiency_alert
SELECT unnest([1, 2, 3, 4]) AS position, unnest([
    'Period: 2024-09-01 to 2024-09-30',
    format('Total Projects: {}', total_projects),
    format('Total Revenue: ¥{:,.2f}', total_revenue),
    format('Total Profit: ¥{:,.2f}', total_profit)
]) AS line
FROM period_summary
UNION ALL
SELECT 5, format('Avg Profit Margin: {:.2f}%', coalesce(round_even(avg(profit_margin * 100), 0)::BIGINT, 0) / 100)
FROM snapshot_period_scan
UNION ALL
SELECT 6, format('[HIGH] {} projects with total loss of ¥{:,.2f}', row_count, total_loss) FROM loss_alert
UNION ALL
SELECT 7, format('[MEDIUM] {} projects with low efficiency scores', row_count) FROM low_efficiency_alert
