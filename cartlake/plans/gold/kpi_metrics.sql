-- Every figure of the three KPI tables as a row of its own.
-- uses: kpi_revenue_by_state_category, kpi_delivery_sla_by_state, kpi_payment_type_breakdown
SELECT 'kpi_revenue_by_state_category' AS kpi_table, customer_state, category AS detail, metric, metric_value
FROM kpi_revenue_by_state_category
UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (customer_state, category))))
UNION ALL
SELECT 'kpi_delivery_sla_by_state', customer_state, NULL, metric, metric_value
FROM kpi_delivery_sla_by_state
UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE customer_state)))
UNION ALL
SELECT 'kpi_payment_type_breakdown', customer_state, payment_type, metric, metric_value
FROM kpi_payment_type_breakdown
UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (customer_state, payment_type))))
