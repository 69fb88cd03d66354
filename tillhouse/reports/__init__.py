"""Reports on sales, prices, baskets, customers and site activity."""
