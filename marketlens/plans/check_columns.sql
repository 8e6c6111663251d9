SELECT table_name, row_ref, r AS failed_rules FROM (
  SELECT 'symbol_profiles' AS table_name, symbol AS row_ref, list_sort(list_filter([
    CASE WHEN as_of_date IS NULL THEN 'as_of_date_missing' END,
    CASE WHEN company_name IS NULL THEN 'company_name_missing' END,
    CASE WHEN length(company_name) > 255 THEN 'company_name_too_long' END,
    CASE WHEN country IS NULL THEN 'country_missing' END,
    CASE WHEN length(country) > 100 THEN 'country_too_long' END,
    CASE WHEN currency IS NULL THEN 'currency_missing' END,
    CASE WHEN length(currency) > 3 THEN 'currency_too_long' END,
    CASE WHEN exchange IS NULL THEN 'exchange_missing' END,
    CASE WHEN length(exchange) > 20 THEN 'exchange_too_long' END,
    CASE WHEN industry IS NULL THEN 'industry_missing' END,
    CASE WHEN length(industry) > 255 THEN 'industry_too_long' END,
    CASE WHEN symbol IS NULL THEN 'symbol_missing' END,
    CASE WHEN length(symbol) > 10 THEN 'symbol_too_long' END], lambda x: x IS NOT NULL)) AS r
  FROM symbol_profiles
  UNION ALL
  SELECT 'run_events', CAST(log_id AS VARCHAR), list_sort(list_filter([
    CASE WHEN length(batch_id) > 50 THEN 'batch_id_too_long' END,
    CASE WHEN length(error_message) > 4000 THEN 'error_message_too_long' END,
    CASE WHEN length(pipeline_name) > 100 THEN 'pipeline_name_too_long' END,
    CASE WHEN status IS NULL OR status NOT IN ('RUNNING', 'SUCCESS', 'FAILED', 'PARTIAL')
         THEN 'status_invalid' END], lambda x: x IS NOT NULL))
  FROM run_events)
WHERE len(r) > 0
