"""Reports on revenue, sellers, prices, payments and baskets."""
