SELECT * FROM monthly_active_customers
