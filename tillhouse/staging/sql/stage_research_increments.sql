SELECT segment, city_id, amount, business_date FROM customer_research
