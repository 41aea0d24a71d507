"""Accepted values, labels and thresholds shared by models and data quality rules."""

# Accepted values for the source feeds.
ORDER_STATUSES = ("PENDING", "SHIPPED", "DELIVERED", "CANCELLED")
RETURN_REASONS = ("WRONG_SIZE", "DAMAGED", "NOT_AS_DESCRIBED", "CHANGED_MIND")
WAREHOUSE_LOCATIONS = ("US-WEST", "US-EAST", "EU-CENTRAL", "APAC")

# Labels assigned by the marts, ordered from best to worst.
CUSTOMER_SEGMENTS = (
    "Champions",
    "Loyal Customers",
    "Recent Customers",
    "Big Spenders",
    "At Risk",
    "Occasional Buyers",
)
VALUE_TIERS = ("High Value", "Mid Value", "Low Value")
PERFORMANCE_TIERS = ("Category Leader", "Top 3", "Top 10", "Standard")

# Data Vault record_source values for master data (customers and products) and orders.
MASTER_DATA_SOURCE = "DUMMYJSON_API"
ORDER_SOURCE = "ORDERS_API"

# Regex for a well-formed email address.
EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+$"

# Order and refund amounts outside these inclusive bounds are suspect.
VALID_AMOUNT_RANGE = (0.01, 100_000)

# Stock levels below this threshold count as low stock.
LOW_STOCK_THRESHOLD = 20
