"""Reports on fulfilment, delivery times and freight."""
