"""Gold layer: master lists and order-to-receipt reconciliation, as functions and SQL views."""
