SELECT
    date,
    COLUMNS('^(impressions|clicks|conversions|revenue)$') AS 'daily_\1',
    avg(COLUMNS('^(impressions|clicks|conversions|revenue)$')) OVER last_7 AS '\1_7d_avg',
    avg(COLUMNS('^(impressions|clicks|conversions|revenue)$')) OVER last_30 AS '\1_30d_avg',
    weeks.* EXCLUDE (_loaded_at),
    months.* EXCLUDE (_loaded_at),
    list_max([days._loaded_at, weeks._loaded_at, months._loaded_at]) AS _loaded_at
FROM campaign_rollups AS days
LEFT JOIN weekly_metrics AS weeks ON date BETWEEN weeks.week AND weeks.week + 6
LEFT JOIN monthly_metrics AS months ON date BETWEEN months.month AND last_day(months.month)
WHERE grain = 'date'
WINDOW last_7 AS (ORDER BY date ROWS 6 PRECEDING), last_30 AS (ORDER BY date ROWS 29 PRECEDING)
