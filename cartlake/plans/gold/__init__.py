"""Gold layer: the three KPI tables, their underlying detail rows, and the job that publishes them."""
