-- uses: forecast_versus_actual
SELECT org, (row_number() OVER (PARTITION BY org ORDER BY round(absolute_error, 6) DESC, item_code))::INT AS place,
    * EXCLUDE (org)
FROM (
    SELECT org, item_code, count(*) AS cases, sum(forecast_qty) AS forecast_total, sum(actual_qty) AS actual_total,
        sum(abs(forecast_qty - actual_qty)) AS absolute_error
    FROM forecast_versus_actual
    GROUP BY org, item_code
)
QUALIFY place <= 10
