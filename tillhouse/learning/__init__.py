"""Identity resolution and machine learning: duplicate account detection, customer clustering and risk scoring."""
