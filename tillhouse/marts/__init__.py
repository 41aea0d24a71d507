"""The mart layer: a star schema of orders, returns and inventory, and the wide order table built from it."""
