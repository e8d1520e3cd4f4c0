-- uses: forecast_versus_actual
SELECT run_date, org, lead_weeks, count(*) AS cases, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
    avg(miss) AS bias, sum(abs(miss)) / nullif(sum(actual_qty), 0) AS wape
FROM (SELECT *, forecast_qty - actual_qty AS miss FROM forecast_versus_actual)
GROUP BY run_date, org, lead_weeks
